"""Rule parameters: built-in defaults < stored global settings < rule params.

The rule catalogue and the scope settings are fixed-size configuration tables
(one row per rule, one settings row); they are read to the driver once and
bound into the plans as literals, so Catalyst folds them and pushes them down.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Global scope settings used when the stored settings do not name them.
DEFAULT_SETTINGS = {
    "min_balance": 10,
    "exclude_cigarette": True,
    "cig_salesman_prefixes": ["TH"],
    "cig_salesman_names": ["MANIKANDAN VAN", "NANDAKUMAR VAN"],
    "cig_locations": ["CBE"],
    "use_source_ignore_flag": False,
    "pp_tolerance_days": 0,
    "pp_salesman_types": ["Grocery 2 Ds"],
}


def stored_settings(settings: DataFrame) -> dict:
    """The stored global settings (latest row), as a dict."""
    rows = settings.orderBy(F.col("updated_at").desc(), F.col("settings_id").desc()).limit(1).collect()
    if not rows or rows[0]["params"] is None:
        return {}
    value = json.loads(rows[0]["params"])
    return value if isinstance(value, dict) else {}


def global_settings(settings: DataFrame) -> dict:
    merged = dict(DEFAULT_SETTINGS)
    merged.update(stored_settings(settings))
    return merged


@dataclass(frozen=True)
class CatalogRule:
    """One rule of the catalogue."""

    rule_code: str
    title: str
    severity: str
    is_enabled: bool
    needs_sales_data: bool
    needs_history: bool
    sort_order: int
    params: dict = field(default_factory=dict)


def read_catalog(catalog: DataFrame) -> list[CatalogRule]:
    """The rule catalogue in sort order."""
    out = []
    for r in catalog.orderBy("sort_order", "rule_code").collect():
        try:
            params = json.loads(r["params"]) if r["params"] else {}
        except ValueError:
            params = {}
        out.append(
            CatalogRule(
                rule_code=r["rule_code"],
                title=r["title"],
                severity=r["severity"],
                is_enabled=bool(r["is_enabled"]),
                needs_sales_data=bool(r["needs_sales_data"]),
                needs_history=bool(r["needs_history"]),
                sort_order=r["sort_order"],
                params=params if isinstance(params, dict) else {},
            )
        )
    return out


class Params:
    """Merged parameters of one rule with typed accessors."""

    def __init__(self, settings: dict, rule_params: dict):
        self.values = dict(settings)
        self.values.update(rule_params or {})

    def get(self, key, default=None):
        v = self.values.get(key)
        return default if v is None else v

    def num(self, key, default) -> Column:
        """A numeric parameter as an exact literal (decimals stay decimal)."""
        v = self.get(key, default)
        if isinstance(v, bool):
            v = int(v)
        if isinstance(v, int):
            return F.lit(v)
        return F.lit(Decimal(str(v)))

    def dec(self, key, default) -> Column:
        """A numeric parameter as a decimal literal, for money comparisons."""
        v = self.get(key, default)
        return F.lit(Decimal(str(v)))

    def text(self, key, default) -> str:
        v = self.get(key, default)
        return str(v)

    def items(self, key, default) -> list:
        v = self.get(key, default)
        if v is None:
            return []
        return list(v) if isinstance(v, (list, tuple)) else [v]


def effective_params(catalog: DataFrame, settings: DataFrame) -> DataFrame:
    """Every rule's final parameters with the layer that supplied each one.

    Computed in Spark: the defaults, the stored settings and each rule's params
    are three maps of compact JSON text, merged key by key; the last layer
    naming a key wins.  Lists and objects stay as written, but for blanks
    between tokens; single numbers lose trailing zeros.
    """
    defaults = F.create_map(
        *[x for k, v in DEFAULT_SETTINGS.items() for x in (F.lit(k), F.lit(json.dumps(v, separators=(",", ":"))))]
    )
    as_text = r"""transform_values(from_json({col}, 'map<string,variant>'), (k, v) ->
        if(schema_of_variant(v) rlike '^(ARRAY|OBJECT)',
           regexp_replace(from_json({col}, 'map<string,string>')[k], r'("(?:[^"\\]|\\.)*")|\s+', '$1'), to_json(v)))"""
    stored = (
        settings.orderBy(F.col("updated_at").desc(), F.col("settings_id").desc())
        .limit(1)
        .select(F.expr(as_text.format(col="params")).alias("settings"))
        .first()
    )
    stored_map = dict(stored["settings"] or {}) if stored else {}
    settings_layer = F.create_map(*[x for k, v in stored_map.items() for x in (F.lit(k), F.lit(v))]) if stored_map \
        else F.create_map().cast("map<string,string>")
    layers = catalog.select("rule_code", F.expr(as_text.format(col="params")).alias("rule"))

    def tagged(m, order):
        return F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"),
                                                                 F.lit(order).alias("o")))

    entries = F.concat(
        tagged(defaults, 0),
        tagged(settings_layer, 1),
        tagged(F.coalesce("rule", F.create_map().cast("map<string,string>")), 2),
    )
    exploded = layers.select("rule_code", F.explode(entries).alias("e"))
    final = exploded.groupBy("rule_code", F.col("e.k").alias("param")).agg(
        F.max(F.struct(F.col("e.o").alias("o"), F.col("e.v").alias("v"))).alias("w")
    )
    origin = F.when(F.col("w.o") == 0, "default").when(F.col("w.o") == 1, "settings").otherwise("rule")
    return final.select(
        "rule_code",
        "param",
        F.col("w.v").alias("value"),
        origin.alias("origin"),
    )


def _defaults_values() -> str:
    rows = ", ".join(
        "('{}', '{}')".format(k, json.dumps(v, separators=(",", ":")).replace("'", "''"))
        for k, v in DEFAULT_SETTINGS.items()
    )
    return rows


# Every rule's merged parameters as SQL over the catalogue and settings tables
# (an independent check of ``effective_params``).
EFFECTIVE_PARAMS_SQL = """
WITH defaults(param, value) AS (VALUES {defaults}),
settings AS (
    SELECT params FROM scope_settings ORDER BY updated_at DESC, settings_id DESC LIMIT 1
),
settings_kv AS (
    SELECT k AS param, json_extract(s.params, '$."' || k || '"')::VARCHAR AS value
    FROM settings s, unnest(json_keys(s.params)) AS t(k)
),
rule_kv AS (
    SELECT c.rule_code, k AS param, json_extract(c.params, '$."' || k || '"')::VARCHAR AS value
    FROM rule_catalog c, unnest(json_keys(c.params)) AS t(k)
),
layered AS (
    SELECT c.rule_code, d.param, d.value, 0 AS layer FROM rule_catalog c, defaults d
    UNION ALL
    SELECT c.rule_code, s.param, s.value, 1 FROM rule_catalog c, settings_kv s
    UNION ALL
    SELECT rule_code, param, value, 2 FROM rule_kv
)
SELECT rule_code, param, arg_max(value, layer) AS value,
       CASE max(layer) WHEN 0 THEN 'default' WHEN 1 THEN 'settings' ELSE 'rule' END AS origin
FROM layered
GROUP BY rule_code, param
""".format(defaults=_defaults_values())
