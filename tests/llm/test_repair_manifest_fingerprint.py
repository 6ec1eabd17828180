"""Conversation repair, manifests and fingerprints on small tables made up here, against brute force."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from answerlens.llm.chat_repair import repair_conversations, repair_digests
from answerlens.llm.merkle_manifest import prove_documents
from answerlens.llm.piecewise_hash import fingerprint, fingerprint_texts, likeness


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def repaired(turns):
    """Everything that a conversation's report holds, by a shortest path over single edits."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, left = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, at, out = heapq.heappop(heap)  # at: initial of the last role
        if i == len(turns) and at in ("", "a"):
            break
        if (i, at) in left:
            continue
        left.add((i, at))
        role = "assistant" if at == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", i, role[0], (*out, role + ":")))
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, at, out))
            if faults[i] not in ("b", "d"):
                more = cost + 3 * (faults[i] == "t")
                heapq.heappush(heap, (more + 3, edits + "R", i + 1, role[0], (*out, f"{role}:{text}")))
                if own[:1] == role[0] or own[:1] == "s" and not at:
                    heapq.heappush(heap, (more, edits + "K", i + 1, own[0], (*out, f"{own}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *map(faults.count, "bdt"), illegal, cost, edits, sha("\n".join(out))


def test_conversation_repair_equals_brute_force(spark):
    # Chat turns made up for the test.
    rng, rows = random.Random(7), []
    for key in [*range(150), None]:
        for turn in range(rng.randint(1, 9)):
            role, text = rng.choice(["user", "assistant", "user", "assistant", "system", "other", None]), rng.choice([None, "", " \n", "a.", "b!", "c", "d.", "e?"])
            rows += [(key, None if rng.random() < 0.1 else 3 * turn, role, text)] * rng.choice([1, 1, 1, 2])
    rows += [(500, n, "user" if n % 3 else "assistant", f"{n}.") for n in range(60)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("key", F.lit("clash"))
    ids = df.select("conv_id").union(spark.range(900, 901))
    expected = {900: (0, 0, 0, 0, 0, 0, "", sha())}
    for key in {r[0] for r in rows}:
        own = [(t, role or "", text or "") for k, t, role, text in rows if k == key]
        expected[key] = repaired(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
    for size in (2048, 4):  # 4: most conversations are cut into parts
        got = {r[0]: tuple(r[1:]) for r in repair_digests(repair_conversations(df, part_size=size), ids).collect()}
        assert got == expected
    assert repair_conversations(df.limit(0)).count() == 0


def test_manifest_equals_brute_force(spark):
    rng = random.Random(2)
    sizes = {None: 1, "": 2, "b": 17, "é": 300, "a": 16}
    rows = [(n, rng.choice([None, "", f"Text {n} é"]), None, source, n if n % 2 else None) for n, source in enumerate(s for s, k in sizes.items() for _ in range(k))]
    rng.shuffle(rows)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema).repartition(3).withColumns({"hash": F.lit("clash"), "tree": F.lit(1), "came": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))})
    got = {r.doc_id: r for r in prove_documents(docs, received={"text": "came"}).collect()}

    def folded(hashes):
        """The last hash of a tree, and the hashes beside each leaf's way up."""
        ways, held = [[] for _ in hashes], [[n] for n in range(len(hashes))]
        while len(hashes) > 1:
            runs = [range(a, min(a + 16, len(hashes))) for a in range(0, len(hashes), 16)]
            for run in runs:
                for node in run:
                    for leaf in held[node]:
                        ways[leaf] += [hashes[n] for n in run if n != node]
            hashes, held = [sha(*[hashes[n] for n in run]) for run in runs], [[leaf for n in run for leaf in held[n]] for run in runs]
        return hashes[0], ways

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: sha(*[written(v) for v in (r[0], r[3], r[2], r[4], r[1])]) for r in rows}
    trees = [(source, sorted(r[0] for r in rows if r[3] == source)) for source in [None, "", "a", "b", "é"]]
    tops = [folded([leaf[i] for i in ids]) for _, ids in trees]
    root, last = folded([top for top, _ in tops])
    for (_, ids), (top, ways), end in zip(trees, tops, last):
        for i, way in zip(ids, ways):
            assert (got[i].leaf, got[i].subroot, got[i].root, got[i].proof) == (leaf[i], top, root, "".join(way + end))
    changed = {r[0] for r in rows if r[0] % 5 == 0 and r[1]}
    assert {i for i, r in got.items() if not r.verified} == changed and all((r.folded_root == r.root) == r.verified for r in got.values())
    twice = prove_documents(docs.union(docs.limit(1)))
    assert twice.count() == len(rows) + 1 and twice.where("not verified").count() == 0 and prove_documents(docs.limit(0)).count() == 0


def test_fingerprints(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilnorstu", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (12, 80, 400, 3000, 90_000)]
    odd = [None, "", "a", "é", "aaaa" * 5000, texts[1], "😀 \n"]
    inserted = [t[:len(t) // 3] + " a few words more " + t[len(t) // 3:] for t in texts]
    rows = [(n, a, b) for n, (a, b) in enumerate(zip(texts + odd, inserted + odd))]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    found = fingerprint_texts(df, {"text": "fine", "edited": "coarse"})
    got = {r.doc_id: r for r in found.withColumn("near", likeness(F.col("fine"), F.col("coarse"))).collect()}
    assert all(got[n].near > 0.6 and (got[n].near < 1) == (n < 5) for n in got) and got[10].fine == fingerprint(texts[1])
    assert all(len(r.fine.split(":")[1]) <= 64 for r in got.values())
    apart = found.alias("a").join(found.alias("b"), F.expr("a.doc_id < b.doc_id and b.doc_id < 5")).select(likeness(F.col("a.fine"), F.col("b.fine")))
    assert {r[0] for r in apart.collect()} == {0.0}
    assert fingerprint_texts(df.limit(0), {"text": "fine"}).count() == 0
