import re

from pyspark.sql import functions as F

from rillet.llm.secrets import RULES, Rule, read_ledger, scan_versions
from tests.llm.frames import DOCS, odd_texts

# Made up for the test; none of these is a real credential.
KEY = "AKIA" + "ABCDEFGH12345678"
TEXTS = odd_texts() + [
    "password = hunter22 and PASSWD:'abc' then Secret=\"s3cr3t-value\"", "token=token=abcdefg", "password=tok: abcdefgh",
    f"é😀 {KEY} x{KEY}9", "AKIASHORT " + "0123456789abcdef" * 2, "deadbeef" * 3 + "g" + "abc" * 7, "api_key: zzzzzz apikey=yyyyyy",
    "password=hunter22"] + ["password=hunter22"] * 3


def expected(text):
    """The rules read with Python's own regular expressions."""
    text = text or ""
    keywords = "password|passwd|secret|token|api_?key"
    assign = re.compile(rf"""(?i:{keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_findings_equal_a_plain_scan(spark, scratch):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], DOCS).withColumn("findings", F.lit(0))
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in scan_versions(docs, f"{scratch}/ledger").collect()}
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert sum(map(len, found.values())) > 10


def test_only_unseen_contents_and_rules_are_scanned(spark, scratch):
    ledger = f"{scratch}/ledger"
    first = spark.createDataFrame([(1, "password=hunter22", "a"), (2, "password=hunter22", "b")], DOCS)
    scan_versions(first, ledger).collect()
    assert read_ledger(spark, ledger).count() == len(RULES)
    later = first.union(spark.createDataFrame([(3, "nothing", "c")], DOCS))
    assert {r.doc_id: len(r.findings) for r in scan_versions(later, ledger).collect()} == {1: 1, 2: 1, 3: 0}
    assert read_ledger(spark, ledger).count() == 2 * len(RULES)
    edited = (Rule("assign", "hunter[0-9]+", 0, 1), *RULES[1:])
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in scan_versions(later, ledger, edited).collect()}
    assert found == {1: [(9, 0, "assign", 17)], 2: [(9, 0, "assign", 17)], 3: []}
    assert read_ledger(spark, ledger).count() == 2 * len(RULES) + 2


def test_no_documents(spark, scratch):
    assert scan_versions(spark.createDataFrame([], DOCS), f"{scratch}/ledger").count() == 0
