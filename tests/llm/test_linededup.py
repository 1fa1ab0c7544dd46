import re

from strata.llm.linededup import Runs, dedup_lines


def slow_dedup(texts, min_chars=10):
    def key(line):
        line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)
    first = {}
    for doc in sorted(texts):
        for line in (texts[doc] or "").split("\n"):
            first.setdefault(key(line), doc)
    return {doc: "\n".join(x for x in (text or "").split("\n")
                           if len(key(x)) < min_chars or first[key(x)] == doc)
            for doc, text in texts.items()}


TEXTS = {
    1: "Shared line here\nonly in one\n", 2: "  shared LINE here\t\nmine alone",
    3: None, 4: "", 5: "short\nshort\nshared line here\nshared line here",
    6: "twice in here\ntwice in here", 7: "short\néééééééééé\nÉéééééééééx",
    8: "éééééééééé\nééééé\nx", 9: "ééééé\r\nonly in one ",
    12: "shared line here"}


def test_matches_brute_force_in_any_number_of_batches(spark):
    docs = spark.createDataFrame(
        [(t, i, "x") for i, t in TEXTS.items()],
        "text string, doc_id long, n_lines string")
    want = slow_dedup(TEXTS)
    for batches in (1, 6):
        rows = dedup_lines(docs, batches=batches, runs=Runs(2)).collect()
        assert {r.doc_id: r.text for r in rows} == want
        for r in rows:
            before = (TEXTS[r.doc_id] or "").count("\n") + 1
            after = len([x for x in want[r.doc_id].split("\n")])
            assert r.n_lines == before
            assert r.n_dropped in (before - after, before - after + 1)


def test_later_documents_meet_earlier_runs(spark):
    runs = Runs()
    schema = "doc_id long, text string"
    dedup_lines(spark.createDataFrame([(1, "a line seen before")], schema),
                batches=1, runs=runs)
    later = dedup_lines(spark.createDataFrame(
        [(2, "A line seen before\nnew"), (None, "new")], schema),
        batches=1, runs=runs)
    assert {r.doc_id: r.text for r in later.collect()} == {2: "new",
                                                           None: "new"}


def test_a_batch_meets_a_merged_run(spark):
    met = []

    class Watched(Runs):
        def unseen(self, keys):
            found = super().unseen(keys)
            met.append([len(level) for level in self.levels])
            return found
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "concat('a line of its own ', id % 30) AS text")
    rows = dedup_lines(docs, runs=Watched()).collect()
    # The last batch meets one merged run instead of three.
    assert met == [[], [1], [2], [0, 1]]
    assert sum(r.n_dropped for r in rows) == 10


def test_odd_documents(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = dedup_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: r.text for r in got.collect()} == slow_dedup(texts)
    assert dedup_lines(no_docs).count() == 0
