import random

from duebook.llm.passages import MIN_WORDS, units, without_repeats, word_count

WORDS = random.Random(5)


def prose(n):
    """Made-up sentences of ten words, n words in all."""
    return " ".join(" ".join(f"w{WORDS.randrange(10**6)}" for _ in range(10)) + "." for _ in range(n // 10))


def found(docs, **more):
    return {row["doc_id"]: (row["text"], [tuple(x) for x in row["removed"]]) for row in without_repeats(docs, **more).collect()}


def test_later_passages_go_and_offsets_point_to_them(spark):
    shared, rows = prose(60), []
    for key in range(6):
        rows.append((key, f"{prose(40)}\n{shared.upper() if key == 3 else shared}\n{prose(30)}"))
    rows.append((9, f"{prose(20)} Thank you. {prose(20)}"))
    rows.append((10, f"{prose(20)} Thank you. {prose(20)}"))
    got = found(spark.createDataFrame(rows, "doc_id long, text string"))
    for key, text in rows:
        kept, removed = got[key]
        if key in (0, 9, 10):
            assert (kept, removed) == (text, [])
        else:
            ((start, end),) = removed
            assert text[start:end].strip().lower() == shared.lower()
            assert kept == text[:start] + text[end:]


def test_rank_and_repeats_within_a_document(spark):
    line = prose(30)
    docs = spark.createDataFrame([(1, f"{line}\n{line}\n"), (2, f"{line}\n")], "doc_id long, text string")
    assert found(docs) == {1: (f"{line}\n", [(len(line) + 1, 2 * len(line) + 2)]), 2: ("", [(0, len(line) + 1)])}
    assert found(docs, rank=-docs["doc_id"]) == {1: ("", [(0, 2 * len(line) + 2)]), 2: (f"{line}\n", [])}


def test_scripts_without_blanks(spark):
    """Made-up strings of Chinese letters."""
    letters = lambda: "".join(chr(0x4E00 + WORDS.randrange(5000)) for _ in range(30))
    shared = f"{letters()}。{letters()}！"
    got = found(spark.createDataFrame([(1, f"{letters()}。{shared}"), (2, f"{letters()}。{shared}")], "doc_id long, text string"))
    assert got[1][1] == [] and got[2][1] == [(31, 93)]


def test_short_lines_of_many_documents(spark):
    rows = [(key, f"Home | About us\n\n{prose(10)} Thank you. {prose(10)}\n") for key in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(removed == [] for _, removed in found(docs).values())
    assert {key: removed for key, (_, removed) in found(docs, min_docs=6).items()} == {key: [(0, 16)] if key else [] for key in range(6)}


def test_odd_rows(odd_documents):
    rows = without_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {row["doc_id"]: len(row["text"]) > 0 for row in rows if row["doc_id"] in (1, 2, 3, 6, 7)} == {1: True, 2: True, 3: False, 6: True, 7: False}
    assert without_repeats(odd_documents.limit(0)).count() == 0


def test_sentences_that_never_stood_together_stay(spark):
    """Each sentence of the last document stands in another one, but no two of them side by side."""
    single = [prose(10) for _ in range(6)]
    rows = [(key, f"{prose(20)} {sentence} {prose(20)}") for key, sentence in enumerate(single)] + [(9, " ".join(single))]
    assert all(removed == [] for _, removed in found(spark.createDataFrame(rows, "doc_id long, text string")).values())


def test_whole_table_against_plain_search(spark, tables_root):
    """Removed is what runs of enough words cover that an earlier text or place has."""
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").select("doc_id", "text")
    got, seen = found(docs), set()
    for key, text in sorted((row["doc_id"], row["text"] or "") for row in docs.collect()):
        parts = units(text)
        covered = set()
        for k in range(len(parts)):
            words, end = 0, k
            while end < len(parts) and words < MIN_WORDS:
                words += word_count(parts[end])
                end += 1
            if words >= MIN_WORDS:
                run = " ".join(" ".join(parts[k:end]).lower().split())
                covered.update(range(k, end) if run in seen else ())
                seen.add(run)
        assert got[key][0] == "".join(part for k, part in enumerate(parts) if k not in covered), key
