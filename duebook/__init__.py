"""duebook: a Spark-native rule engine for a distributor's outstanding receivables.

Daily "outstanding with outlet" report files arrive as CSV text lines.  The
library turns them into a document fact partitioned by snapshot, keeps the
salesman, beat and customer dimensions and monthly sales current, applies the
global scope filters once, evaluates a catalogue of credit and discipline rules
as DataFrame operators, honours data-driven exceptions, and serves roll-ups of
the resulting violations.  Every step is a DataFrame plan that Catalyst
optimises; nothing is collected to the driver except the fixed-size rule
catalogue and scope settings.
"""

from duebook.feed import Feed, Ledger

__all__ = ["Feed", "Ledger"]
