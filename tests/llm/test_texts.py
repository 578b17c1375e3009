"""Mixing, filters, licences, leaks, toxicity, scores and chat trees on small tables."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from orgledger.llm import chat, decontamination, language_model, licences, mixing, toxicity, url_filter
from orgledger.llm.words import SPACED, blocks

random.seed(5)
ODD = {1: None, 2: "", 3: " \n ", 4: "x" * 200_000, 5: "a b"}


def prose(n):
    return " ".join(random.choice(["sun", "moon", "tree", "river", "stone", "bird", "wind"]) + random.choice("abcdefgh") for _ in range(n))


def test_seats_go_to_the_highest_quotients(spark):
    weights, seats = [53.0, 24.0, 23.0, 0.0, 23.0], 17
    won = Counter(i for _, i in sorted((-w / (2 * k + 1), i) for i, w in enumerate(weights) for k in range(seats))[:seats])
    rows = spark.createDataFrame([(0, i, w, seats) for i, w in enumerate(weights)], "g int, i int, w double, seats int")
    assert {r.i: r.quota for r in mixing.apportion(rows, ["g"], "i", "w", "seats").collect()} == {i: won[i] for i in range(5)}


def test_mix_meets_targets(table):
    texts = ODD | {i: prose(i % 50) for i in range(10, 400)}
    mix = mixing.mix_sources(table(texts), [3, 1, 2], block=8, shard_docs=50).collect()
    assert {r.doc_id: r.size for r in mix} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r.size for r in mix)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8 * 5
    assert mix and mixing.mix_sources(table({}), [1]).count() == 0


def test_mix_counts_repeated_rows_each(table):
    rows = table({i: "a b c d" for i in range(1, 60)})
    mix = mixing.mix_sources(rows.union(rows), [1], block=4).collect()
    assert len(mix) == 118 and all(r.source_size == 4 * sum(o.source == r.source for o in mix) for r in mix)
    assert abs(sum(r.taken for r in mix) - 1.5 * 4 * 118) <= 4 * 3


def test_mix_names_the_words_it_takes(table):
    texts = ODD | {i: prose(i % 50) for i in range(10, 200)}
    mix = mixing.mix_sources(table(texts), [3, 1, 2], block=8, shard_docs=50).collect()
    for r in mix:
        times = Counter(i for run in r.runs for _ in range(run.times) for i in range(run.start, run.stop))
        assert sum(times.values()) == r.taken and set(times) <= set(range(r.size)) and max(times.values(), default=0) <= 2
    assert any(0 < r.taken < r.size for r in mix) and any(r.taken > r.size for r in mix)


def test_url_rules_and_templates(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow")]
    urls = {1: "http://X.A.net/en/1?q", 2: "http://a.net/de/1", 3: "http://anet/en/1", 4: None, 5: "no scheme", 6: "http://a.net?x"}
    found = url_filter.judge_urls(spark.createDataFrame(list(urls.items()), "page_id int, url string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in found} == {
        1: ("x.a.net", "/en/1", "a.net/en/"), 2: ("a.net", "/de/1", "net/"), 3: ("anet", "/en/1", None),
        4: ("", "", None), 5: ("", "", None), 6: ("a.net", "", None),
    }
    assert {r.page_id: r.verdict for r in found if r.rule} == {1: "allow", 2: "block"}


def test_url_templates_without_labels_learn_from_their_neighbours(spark):
    rules = [("bad.org", "/shop/", "block"), ("good.org", "/news/", "allow"), ("mixed.org", "/shop/", "block"), ("mixed.org", "/news/", "allow")]
    hosts = {"a.bad.org": ["shop", "news"], "a.good.org": ["shop", "news"], "a.mixed.org": ["shop", "news"], "new.com": ["shop", "news"]}
    urls = [f"http://{h}/{part}/{i}" for h, parts in hosts.items() for part in parts for i in range(40)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {(r.host, r.template): (r.verdict, r.blocked_share) for r in url_filter.judge_urls(table.union(table), rules).collect()}
    assert {k for k, (verdict, _) in found.items() if verdict == "block"} == {(h, "/shop/{n}") for h in hosts if h != "a.good.org"}
    # A host's own pages count as well as the same template elsewhere.
    assert found["new.com", "/news/{n}"][1] < found["a.bad.org", "/news/{n}"][1] < 0.8
    assert {r.verdict for r in url_filter.judge_urls(table, [("else.net", "/", "block")]).collect()} == {"allow"}


def test_licences(table):
    wrapped = licences.SENTENCES["mit-grant"].replace(" to deal", "\nto deal") + ":\n\n" + licences.SENTENCES["mit-notice"] + "."
    texts = ODD | {10: f"intro\n{wrapped}", 11: "code\nLicensed under the Apache License, Version 2.0.\nmore", 12: "a licence fee"}
    found = {r.doc_id: r.licences for r in licences.scan_licences(table(texts)).collect()}
    assert found == {i: [] for i in texts} | {10: ["MIT"], 11: ["Apache-2.0"]}


def test_standard_notices_of_common_licences(spark, table):
    def gnu(name, end, what="program"):
        return (
            f"This {what} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {name} Public\n"
            f"License as published by the Free Software Foundation{end}\n\nIt comes without any warranty."
        )

    later = " of the License, or\n(at your option) any later version."
    bsd = "\n".join(f"{licences.SENTENCES[i]}." for i in ("bsd-grant", "bsd-source", "bsd-binary"))
    work = "This work is licensed under a Creative Commons"
    notices = [
        ("GPL-2.0-or-later", gnu("General", f"; either version 2{later}")),
        ("GPL-2.0-only", gnu("General", "; version 2 of the License.")),
        ("GPL-3.0-or-later", gnu("General", f", either version 3{later}").replace("This program", "Frob")),
        ("LGPL-2.1-or-later", gnu("Lesser General", f"; either\nversion 2.1{later}", "library")),
        ("AGPL-3.0-or-later", gnu("Affero General", f", either version 3{later}")),
        ("MPL-2.0", "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
        ("CC-BY-4.0", f"{work} Attribution 4.0 International License."),
        ("CC-BY-NC-SA-3.0", f"{work} Attribution-NonCommercial-ShareAlike 3.0 Unported License."),
        ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", f"{bsd}\n3. Neither the name of Example, Inc. nor the names of its\ncontributors may be used to endorse or promote "
         "products derived from\nthis software without specific prior written permission."),
    ]
    found = {r.doc_id: r.licences for r in licences.scan_licences(table({i: t for i, (_, t) in enumerate(notices)})).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(notices)}
    assert licences.known_sentences(spark).groupBy("sentence").count().where("count > 1").count() == 0


def test_licences_named_by_tag_or_title(table):
    texts = {
        "MIT": ["# SPDX-License-Identifier: MIT\nimport os", "The MIT License (MIT)\n\nCopyright (c) Example"],
        "GPL-3.0-only": ["GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone may copy.", "SPDX-License-Identifier: GPL-3.0"],
        "GPL-2.0-or-later": ["/* SPDX-License-Identifier: GPL-2.0-or-later */"],
        "BSD-3-Clause": ["It works. Licensed under the BSD 3-Clause License."],
        "EPL-2.0": ["Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM"],
        None: ["The identifier: MIT", "a driving license"],
    }
    rows = [(licence, text) for licence, group in texts.items() for text in group]
    found = {r.doc_id: r.licences for r in licences.scan_licences(table({i: t for i, (_, t) in enumerate(rows)})).collect()}
    assert found == {i: [x] if x else [] for i, (x, _) in enumerate(rows)}


def test_leaks_are_found_through_edits(spark, table):
    item = prose(20) + " été " + prose(19)
    words = item.split()
    edited = " ".join(w for i, w in enumerate(words) if i % 11 != 5)
    texts = ODD | {10: f"{prose(50)} {item.upper()}! {prose(50)}", 11: f"{prose(60)} {edited} {prose(9)}", 12: prose(300)}
    items = spark.createDataFrame([(1, item), (2, "two words"), (3, None)], "item_id bigint, text string")
    found = {r.doc_id: (r.item_id, r.score) for r in decontamination.contaminated(table(texts), items).collect()}
    assert set(found) == {10, 11} and found[10] == (1, 1.0) and 0.7 < found[11][1] < 1
    assert decontamination.contaminated(table(texts), items.limit(0)).count() == 0


@pytest.mark.parametrize("exact_copies", [0, 60])
def test_every_copy_that_aligns_is_found(spark, table, exact_copies):
    # Texts made up for the test; edited copies of an item with words replaced, added and left out.
    item = [f"w{i}" for i in range(40)]
    copies = {
        1: [f"new{i}" if i % 5 == 4 else w for i, w in enumerate(item)],
        2: [f"new{i}" if i % 4 == 3 and i < 39 else w for i, w in enumerate(item)],
        3: [x for i, w in enumerate(item) for x in ([w, f"new{i}"] if i % 2 and i < 39 else [w])],
        4: item[10:30],
    }
    texts = {i: f"{prose(30)} {' '.join(words)} {prose(30)}" for i, words in copies.items()}
    texts |= {100 + i: f"{prose(30)} {' '.join(item)}" for i in range(exact_copies)} | {99: prose(200)}
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: r.score for r in decontamination.contaminated(table(texts), items).collect()}
    assert set(found) == set(texts) - {99}
    assert [round(found[i] * 40) for i in copies] == [25, 22, 21, 20]


def test_toxicity_of_held_out_texts(spark, table):
    texts = ODD | {i: prose(30) + (" rotten fool " if i % 4 == 0 else " kind friend ") + prose(30) for i in range(10, 210)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(10, 150)], "doc_id bigint, label int")
    found = {r.doc_id: r.toxicity.score for r in toxicity.with_toxicity(table(texts), labels).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(150, 210))
    assert all(0 <= found[i] < 0.5 for i in ODD)
    assert {r.toxicity.score for r in toxicity.with_toxicity(table(ODD), labels).collect()} == {0.0}


def test_pruned_search_equals_full_search(spark, table):
    import numpy as np

    rows = [(i, prose(40) + (" rotten" if i % 3 == 0 else " kind"), int(i % 3 == 0)) for i in range(400)]
    index = toxicity.build_index(spark.createDataFrame(rows, "doc_id bigint, text string, label int"), 500)
    dense = np.zeros((len(index.ids), len(index.terms)))
    dense[index.example, np.repeat(np.arange(len(index.terms)), index.offsets[:, -1] - index.offsets[:, 0])] = index.weight
    for counts in toxicity.word_counts([prose(60).encode() + b" kind" for _ in range(50)], index.terms):
        at, weights = index.vector(counts)
        cosines = np.sort(dense[:, at] @ weights)[::-1]
        assert np.allclose(index.nearest(at, weights, 10)[1], cosines[:10])


def test_scores_add_up_and_beat_counts(table):
    texts = ODD | {i: " ".join(random.choice(["the red fox", "a blue bird"]) for _ in range(40)) for i in range(10, 60)}
    docs = table(texts)
    model = language_model.fit(docs.where("doc_id < 50"))
    count = Counter(w for i, t in texts.items() if i < 50 for w in [*(t or "").split(), None])
    n, v = sum(count.values()), len(count)
    found = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    for i, text in texts.items():
        words = [*(text or "").split(), None]
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in count for w in words))
        assert math.isclose(found[i].base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words), abs_tol=1e-6)
    assert all(found[i].score > found[i].base_score for i in range(50, 60))


def test_language_model_without_training_texts(table):
    for rows in ({}, ODD):
        model = language_model.fit(table(rows))
        assert language_model.score(table({}), model).count() == 0
        found = {r.doc_id: r for r in language_model.score(table(ODD), model).collect()}
        assert found.keys() == ODD.keys() and all(math.isfinite(r.score) and r.score < 0 for r in found.values())


def test_every_pair_of_classes_has_weights_of_its_own(spark):
    # After each pair of classes another class always follows.
    size = language_model.CLASSES
    follows = {c: (7 * c + c // size) % size for c in range(size**2)}
    counts = spark.createDataFrame([(c, k, 10) for c, k in follows.items()], "context int, kind int, n bigint")
    weights = language_model.train(counts, 10 * size**2, 24)
    contexts = list(follows)
    shares = language_model.class_log_shares(weights, np.array(contexts))
    assert (shares.argmax(axis=1) == list(follows.values())).all()


def test_language_model_shares_sum_to_one_and_follow_word_order(table):
    # Each word is mostly followed by the next one of the alphabet.
    vocabulary = [a + b + c + "ing" for a in "bcdfghkl" for b in "aeiou" for c in "lmn"]
    texts = {}
    for i in range(400):
        at, words = i, []
        for _ in range(50):
            at = at + 1 if random.random() < 0.8 else random.randrange(120)
            words.append(vocabulary[at % 120])
        texts[i] = " ".join(words)
    model = language_model.fit(table(texts))

    def ending(text):
        tokens = language_model.Tokens(next(blocks([text.encode()], SPACED)), model.singles)
        return model.class_logs[tokens.contexts()[-1], language_model.END] - model.room[language_model.END, 0]

    def scores(texts):
        found = {r.doc_id: r.score for r in language_model.score(table(dict(enumerate(texts))), model).collect()}
        return [found[i] for i in range(len(texts))]

    for first in (vocabulary[3], vocabulary[-2], "unseen"):
        alone, *pairs = scores([first, *(f"{first} {word}" for word in vocabulary)])
        shares = [10 ** (pair - alone + ending(first) - ending(f"{first} {w}")) for pair, w in zip(pairs, vocabulary)]
        assert 0.8 < sum(shares) < 1.0001
    # All words end alike, so only the most frequent ones have a class of their own.
    right, wrong = scores([" ".join(vocabulary), " ".join(reversed(vocabulary))])
    assert right > wrong + 10


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\</s>", "plain \\ < [", ""])
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and chat.STOP not in chat.escape(text)


def test_conversations_survive_the_token_trees(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    # Chat turns made up for the test: shared beginnings, a copy, a beginning alone, odd texts.
    turns = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "yes")],
        2: [("user", "hi"), ("assistant", "hello"), ("user", "other"), ("assistant", "é <|im_end|>")],
        3: [("user", "hi"), ("assistant", "hello")],
        4: [("user", "hi"), ("assistant", "hello")],
        5: [(None, None), ("assistant", "")],
    }
    rows = [(c, i, r, t) for c, all_ in turns.items() for i, (r, t) in enumerate(all_)]
    trees = chat.token_trees(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), tokenizer)
    read = {r.conv_id: r for r in chat.read_conversations(trees, tokenizer).collect()}
    for c, all_ in turns.items():
        assert [(t.role, t.text) for t in read[c].turns] == [(r or "", t or "") for r, t in all_]
        assert "".join(read[c].learnt) == "".join(t for r, t in all_ if r == "assistant")
    segments = {r.conv_id: r for r in trees.collect()}
    assert sorted(len(segments[c].tokens) == 0 for c in (3, 4)) in ([False, True], [True, True])
    for s in segments.values():
        assert s.position == sum(a.stop - a.start for a in s.ancestors)
