"""Word search, secrets and repaired conversations against plain versions on small tables."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from orgledger.llm import lexical_search, secret_scan, turn_repair

ODD = {1: None, 2: "", 3: " \n ", 4: "x" * 200_000, 5: "Straße A1 a1"}


def best_documents(docs, items, top):
    """Scores every document for every search text."""
    words = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower())) for i, t in docs.items()}
    n, length = sum(map(bool, words.values())), sum(c.total() for c in words.values())
    found = set()
    for item, text in items.items():
        scores = Counter()
        for word in set(re.findall(r"\w+", (text or "").lower())):
            holders = [i for i, c in words.items() if c[word]]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holders) + 1)))
            for i in holders:
                m = 50 + 50 * words[i].total() * n // length
                scores[i] += weight * (10**9 * words[i][word] // (1000 * words[i][word] + 20 * m))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return found


def test_search_finds_the_best_documents(spark, table):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(draw.choices(vocabulary, range(1, 61), k=draw.randrange(1, 40))) for i in range(10, 700)}
    texts |= ODD | {i: "same words here" for i in range(700, 900)}
    items = {1: "w1 w2, W3!", 2: None, 3: "", 4: "here same", 5: "unknown", 6: "straße a1", 7: " ".join(vocabulary)}
    asked = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    want = best_documents(texts, items, 20)
    for block_bytes in (1 << 25, 8):
        found = lexical_search.rank_documents(table(texts), asked.union(asked), top=20, block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert lexical_search.rank_documents(table({}), asked).count() == 0
    assert lexical_search.rank_documents(table(texts), asked.limit(0)).count() == 0


def test_no_document_beats_the_bound_of_its_ball():
    draw = random.Random(4)
    queries = lexical_search.Queries([0, 1], [*range(30)], *map(np.array, ([0, 1, 2, 2, 7, 20], [0, 3, 6])))
    rows = [sorted(draw.sample(range(30), draw.randrange(1, 9))) for _ in range(500)]
    starts = np.cumsum([0, *map(len, rows)])
    terms = np.array([t for r in rows for t in r])
    shares = np.array([draw.randrange(10**10) for _ in terms])
    docs, balls = lexical_search._grow(lexical_search.Documents(np.arange(500), starts, terms, shares), queries)
    assert sorted(docs.ids) == list(range(500))
    for ball, query in itertools.product(balls, range(2)):
        asked = np.isin(np.arange(30), queries.of(query)).astype(int)
        assert docs.dot(asked)[ball.first : ball.last].max() <= ball.bounds[query]


def test_secrets_stand_where_they_are_found(table):
    # Made-up credentials.
    texts = ODD | {
        10: 'é PassWord = "abc12" then API_key: \'Xy/9.zz==\' and token=token=abcdefgh',
        11: "password: token: abcdefgh",
        12: "AKIA" + "Z" * 16 + " AKIAshort " + "0123456789abcdef01234567" + " deadbeef",
        13: "ſecret=abcdefgh \U0001f600 secret=abcdefgh",
        14: "secret=abcdef " * 3000,
    }
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.scan_secrets(table(texts)).collect()}
    assert set(found) == set(texts) and not any(found[i] for i in ODD if i != 4)
    for i, text in texts.items():
        assign = re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.I | re.A
        )
        want = [("assign", *m.span()) for m in assign if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [s for s in found[i] if s[0] != "random"] == sorted(want, key=lambda s: s[1])
    assert secret_scan.scan_secrets(table({})).count() == 0


def test_random_runs_are_told_from_ordinary_ones(table):
    draw = random.Random(6)
    symbols = secret_scan.ENCODINGS[3][1]
    drawn = {i: "key " + "".join(draw.choices(symbols, k=40)) for i in range(300)}
    plain = {i: "see " + "".join(draw.choices(["get", "Element", "By", "Name", "List", "Of", "Rows"], k=12))[:40] for i in range(300, 900)}
    found = {r.doc_id: len(r.secrets) for r in secret_scan.scan_secrets(table(drawn | plain)).collect()}
    right = sum(found[i] > 0 for i in drawn)
    wrong = sum(found[i] > 0 for i in plain)
    assert right >= 270 and wrong <= 0.1 * right


def repaired(rows):
    """The cheapest edits of one conversation, by trying all of them."""
    seen = set()

    def allowed(roles):
        return re.fullmatch(r"s?(ua)*u?", roles) is not None

    options = {(0, "", ())}
    for role, text in rows:
        bare = re.sub(r"[ \t\n\x0B\f\r]", "", text)
        gone, cut = not bare or (role, text) in seen, bool(bare) and bare[-1] not in ".!?"
        seen.add((role, text))
        for _ in range(2):
            options |= {
                (c + 3, a + "I", (*t, (r, ""))) for c, a, t in options for r in ("user", "assistant")
                if allowed("".join(x[0][:1] for x in t) + r[0])
            }
        after = {(c + 4, a + "D", t) for c, a, t in options}
        if not gone:
            for c, a, t in options:
                for letter, name, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if name and allowed("".join(x[0][:1] for x in t) + name[0]):
                        after.add((c + price + 3 * cut, a + letter, (*t, (name, text))))
        # Conversations that end in the same role can be continued alike.
        best = {}
        for option in sorted(after, key=lambda o: o[:2]):
            best.setdefault(option[2][-1][0][:1] if option[2] else "", []).append(option)
        options = {o for group in best.values() for o in group if o[0] == group[0][0]}
    for _ in range(2):
        options |= {
            (c + 3, a + "I", (*t, (r, ""))) for c, a, t in options for r in ("user", "assistant")
            if allowed("".join(x[0][:1] for x in t) + r[0])
        }
    whole = [o for o in options if re.fullmatch(r"(s?(ua)+)?", "".join(x[0][:1] for x in o[2]))]
    cost, audit, turns = min(whole, key=lambda o: o[:2])
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_repair_is_the_cheapest(spark):
    # Made-up conversations with faults of every kind.
    draw = random.Random(8)
    talks = {
        i: [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(["Yes.", "No!", "so", " ", "Why?", f"{i}."]))
            for _ in range(draw.randrange(1, 8))]
        for i in range(150)
    }
    talks[None] = [("user", "Hello."), ("assistant", "Hello.")]
    rows = [(i, turn, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string")
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in turn_repair.repair_reports(table).collect()}
    assert found == {i: repaired(talk) for i, talk in talks.items()}
    assert turn_repair.repair_reports(table.limit(0)).count() == 0


def test_repair_crosses_blocks_and_counts_faults(spark):
    rows = [(1, 2 * i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(2000)]
    rows += [(2, None, None, None), (2, 5, "user", "Yes"), (2, 5, "user", "Yes"), (2, 9, "user", "x" * 100_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in turn_repair.repair_reports(table).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps) == ("K" * 2000, 0, 1999)
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (3, 1, 1, 1, 3)
    assert (two.audit, two.cost) == ("DKDR", 14)
