"""Whole jobs and single formulas against plain versions of them."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from hopdelta.llm import decision_list, jobs
from hopdelta.llm.quality_model import FactorisationMachine


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/{os.environ.get('HOPDELTA_TEST_FOLDER', 'sf0.01')}"


def test_conversations_read_back_have_their_digests(spark, folder):
    table = jobs.table(spark, folder, "conversations")
    said = defaultdict(list)
    for r in table.collect():
        said[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    want = set()
    for conv, turns in said.items():
        turns = [t[2:] for t in sorted(turns)]
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        want.add((conv, len(turns), whole, len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert {tuple(r)[:5] for r in jobs.chat_digests(table).collect()} == want


def test_pairs_of_inputs_add_their_products():
    r = np.random.default_rng(3)
    machine = FactorisationMachine(0.3, r.normal(size=30), r.normal(size=(30, 4)))
    starts, numbers, values = np.array([0, 5]), r.permutation(30)[:12], r.normal(size=12)
    for start, end, got in zip(starts, [5, 12], machine.margins(numbers, values, starts)[0], strict=True):
        want = machine.bias + sum(values[i] * machine.weights[numbers[i]] for i in range(start, end))
        for i in range(start, end):
            for j in range(start, i):
                want += machine.vectors[numbers[i]] @ machine.vectors[numbers[j]] * values[i] * values[j]
        assert np.isclose(got, want)


def test_every_document_has_a_place_in_its_shard(spark, folder):
    texts = {r.doc_id: (r.text or "").encode() for r in jobs.table(spark, folder, "documents").collect()}
    slots, found = defaultdict(list), jobs.document_shards(spark, folder).collect()
    for r in found:
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "key")
        assert r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24
        slots[r.shard].append(r.slot)
    assert len(found) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 24 for r in found) < len(found) / 12


def test_license_phrases_match_a_plain_search(spark, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = {}
    for r in jobs.table(spark, folder, "documents").collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        want[r.doc_id] = len(words), len(places), min(starts, default=None), max(starts, default=None), labels
    got = {r.doc_id: tuple(r)[1:6] for r in jobs.license_notices(spark, folder).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_a_learned_rule_means_the_same_in_spark(spark, folder):
    from hopdelta.llm.text_statistics import statistics_column

    texts = jobs.table(spark, folder, "documents").select("doc_id", statistics_column()("text").alias("s")).select("doc_id", "s.*")
    labelled = texts.join(jobs.table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    learned = decision_list.learn_decision_list(labelled)
    ratios = [f"{expression} AS `{name}`" for name, expression in decision_list.FEATURES.items()]
    rows = texts.selectExpr("doc_id", *ratios).toPandas().set_index("doc_id")
    first = np.zeros(len(rows), int)
    for number in range(len(learned.rules), 0, -1):
        first[decision_list.covered(learned.rules[number - 1], rows)] = number
    got = {r.doc_id: r.rule or 0 for r in texts.select("doc_id", learned.rule().alias("rule")).collect()}
    assert learned.rules and got == dict(zip(rows.index, first.tolist(), strict=True))
