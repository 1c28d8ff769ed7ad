"""The audit of sources against a direct computation. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hourlypanel.llm import source_audit

KIND = "doc_id long, text string, lang string, source string, value long"  # the last name clashes with a result's
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def audit(rows):
    """All groups, terms and pairs in whole Python numbers."""
    texts = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), lang or "", source or "")
             for _, text, lang, source, _ in rows]
    result = []
    for lang in {x[1] for x in texts}:
        own = [(words, source) for words, x, source in texts if x == lang]
        in_docs = Counter(w for words, _ in own for w in set(words))
        kept = [w for w, n in in_docs.items() if n >= 10]
        counts = defaultdict(Counter)
        for words, source in own:
            counts[source].update(w for w in words if in_docs[w] >= 10)

        def shares(count):
            total = sum(count.values()) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((Counter(c) for c in counts.values()), Counter()))
        part = {s: shares(c) for s, c in counts.items()}
        for s in counts:
            found = {"pair": [(sum(gap(part[s][w], part[o][w]) for w in kept), o) for o in counts if o != s],
                     "term": [(gap(part[s][w], whole[w]), w) for w in kept if counts[s][w] and part[s][w] > whole[w]]}
            for name, items in found.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, s, name, item, value, k + 1) for k, (value, item) in enumerate(items) if name == "pair" or k < 10]
    return sorted(result)


def test_audit_equals_a_direct_computation(spark, monkeypatch):
    own = random.Random(3)
    words = ["".join(own.choice("aeilnrstéß") for _ in range(own.randrange(1, 6))) for _ in range(120)]
    rows = []
    for k in range(300):
        lang, source = own.choice(["en", "en", "de", None]), own.choice(["a", "b", "b", "b", "B", "é", "", None])
        some = words[len(source or ""):] if lang == "en" else words[:60]
        rows.append((k, " 1-".join(own.choice(some).upper() if k % 7 == 0 else own.choice(some) for _ in range(own.randrange(30))), lang, source, 1))
    rows += [(400, None, "en", "silent", 1), (401, "only here", "xx", "a", 1), (402, "", "xx", "b", 1), (403, "wort " * 60_000, "de", "a", 1)]
    rows += [rows[0]] * 3
    df, want = spark.createDataFrame(rows, KIND).repartition(3), audit(rows)
    assert sorted(map(tuple, source_audit.audit_sources(df).select(COLUMNS).collect())) == want
    monkeypatch.setattr(source_audit, "SHARD_POSTINGS", 50)  # many parts of the index give the same sums
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 3)
    assert sorted(map(tuple, source_audit.audit_sources(df).select(COLUMNS).collect())) == want
    assert source_audit.audit_sources(df.limit(0)).count() == 0


def test_shares_are_exact_where_products_leave_64_bits(spark):
    pairs = [(2, 3), (8_999_999_999_999_999, 9_000_000_000_000_000), (7, 7), (123_456_789_012_345, 8_000_000_000_000_001)]
    got = spark.createDataFrame(pairs, "n long, total long").select(source_audit.share(F.col("n"), F.col("total"))).collect()
    assert [r[0] for r in got] == [1 + 10**9 * n // total for n, total in pairs]
