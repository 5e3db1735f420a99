"""Operators that look at each text: licences, languages, quality, benchmark items, tokens."""

from __future__ import annotations

import glob
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm import queries
from streamtally.llm.decontamination import benchmark_leaks, without_leaks
from streamtally.llm.language_id import LanguageModel, identify_languages, learn_languages, suffix_automaton
from streamtally.llm.license_scan import scan_licenses
from streamtally.llm.license_templates import LICENSE_TEMPLATES
from streamtally.llm.quality import abusive_words, accepted_documents, learn_quality, score_quality
from streamtally.llm.token_shards import BLOCKS, Block, Encoder, read_token_index, write_token_shards
from streamtally.llm.words import hash_words
from streamtally.session import checkpoint_root

from .texts import ODD_TEXTS, changed, sentence


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, window string")


def test_licences_are_found_in_any_surroundings(spark):
    texts = [f"{sentence(k, 3 * k)} {text.upper() if k % 2 else text}, {sentence(-k, 40)}" for k, (_, text) in enumerate(LICENSE_TEMPLATES)]
    found = scan_licenses(table(spark, texts + ODD_TEXTS + ["Licensed under", "the MIT family's license"])).collect()
    assert {(k, name) for k, (name, _) in enumerate(LICENSE_TEMPLATES)} == {(r.doc_id, r.license) for r in found}
    place = {r.doc_id: r.first_word for r in found}
    assert place[5] == 15
    assert scan_licenses(table(spark, texts).limit(0)).count() == 0


GNU_NOTICE = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD = """Copyright (c) 2020, Example Ltd. Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
RELATED_LICENSES = [
    ("LGPL-2.1", GNU_NOTICE.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_NOTICE.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_NOTICE.format("Affero General Public License", "3")),
    ("GPL-2.0", GNU_NOTICE.format("General Public License", "2")),
    ("GPL-2.0", "This file is under the GNU General Public License version 2."),
    ("LGPL-2.1", "Under the GNU Lesser General Public License, version 2.1, see below"),
    ("BSD-2-Clause", BSD + 'THIS SOFTWARE IS PROVIDED "AS IS"'),
    ("BSD-3-Clause", BSD + """3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED "AS IS\""""),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under the Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-NC-4.0", "see https://creativecommons.org/licenses/by-nc/4.0/"),
    ("0BSD", ISC + '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
    ("ISC", ISC + ', provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE"),
    ("GPL-3.0", "https://www.gnu.org/licenses/gpl-3.0.html"),
]


def test_related_licences_are_told_apart(spark):
    texts = [f"{sentence(k, 9)} {text} {sentence(-k, 9)}" for k, (_, text) in enumerate(RELATED_LICENSES)]
    both = f"{RELATED_LICENSES[1][1]} Parts are under these terms: {RELATED_LICENSES[7][1]}"
    found = {(r.doc_id, r.license) for r in scan_licenses(table(spark, [*texts, both, both])).collect()}
    twice = {(len(texts) + k, name) for k in range(2) for name in ("LGPL-3.0", "BSD-3-Clause")}
    assert found == {(k, name) for k, (name, _) in enumerate(RELATED_LICENSES)} | twice


def test_licence_retrieval_equals_brute_force(spark):
    def runs(text):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
        return {tuple(words[k:k + 3]) for k in range(len(words) - 2)}

    templates = tuple((f"own-{k}", sentence(500 + k, 4 + 9 * k)) for k in range(12))
    texts = [f"{sentence(k, 30)} {changed(text, k + 50 * j, share)} {sentence(-k, 30)}"
             for j, share in enumerate((0.0, 0.02, 0.05, 0.1)) for k, (_, text) in enumerate(templates)]
    expected = {(k, name) for k, text in enumerate(texts) for name, own in templates if len(runs(own) & runs(text)) >= 0.8 * len(runs(own))}
    assert len(expected) < len(texts)
    assert {(r.doc_id, r.license) for r in scan_licenses(table(spark, texts), templates).collect()} == expected


def test_automaton_reads_exactly_the_substrings():
    text = b"abcbcabbacbc"
    moves = suffix_automaton(np.frombuffer(text, np.uint8))
    for piece in {text[a:b] for a in range(12) for b in range(a + 1, 13)} | {b"aa", b"cc", b"abcbb"}:
        state = 0
        for symbol in piece:
            state = moves[state].get(symbol) if state is not None else None
        assert (state is not None) == (piece in text)


def test_phrases_of_a_sample_of_its_own():
    model = LanguageModel({"x": ["the cat sat on the mat"], "y": ["zzz"]})
    known, other = model.phrases(pa.array(["the mat sat", "zzzz", None]))[0], model.phrases(pa.array(["the mat sat", "zzzz"]))[1]
    assert known[0] < other[0] and other[1] < known[1] and known[2] == 0


def test_languages_on_held_out_documents(spark, small_dir):
    found = queries.document_languages(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count() > 100


def test_languages_of_odd_texts(spark):
    docs = table(spark, ODD_TEXTS)
    model = learn_languages(spark.createDataFrame([("hello you there", "en"), ("ñandú señor", "es"), (None, "fr"), ("q", None)], "text string, lang string"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[k].lang_pred for k in range(7)] == ["und"] * 4 + ["es", "es", "und"]  # the smaller sample wins a tie
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_samples_of_tables_full_of_copies(spark, monkeypatch):
    copies = spark.range(200_000).select(F.lit("the same text again").alias("text"))
    others = spark.createDataFrame([(sentence(k, 20),) for k in range(20)], "text string")
    texts = copies.union(others)
    assert learn_languages(texts.withColumn("lang", F.lit("en"))).languages == ["en"]
    monkeypatch.setattr("streamtally.llm.quality.SAMPLE_TEXTS", 12)
    assert learn_quality(copies.limit(20_000).union(others)).any()


def test_quality_agrees_with_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    weights = learn_quality(docs)
    judged = score_quality(docs, weights).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    clean, poor = judged.where("quality = 1 AND toxic = 0"), judged.where("quality = 0")
    assert clean.where("accepted").count() >= 0.99 * clean.count()
    assert poor.where("accepted").count() <= 0.1 * poor.count()
    odd = table(spark, ODD_TEXTS)
    scores = {r.doc_id: r.score for r in score_quality(odd, weights).collect()}
    assert len(scores) == len(ODD_TEXTS) and scores[0] == scores[1] == scores[2] == 0
    assert accepted_documents(odd, weights).columns == odd.columns
    assert learn_quality(odd.limit(0)).any() == False


def test_abuse_is_found_in_every_language(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").repartition(8)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    words = abusive_words(docs, labels.where("doc_id % 2 = 1"))
    judged = score_quality(docs, learn_quality(docs, words), words).join(labels.where("doc_id % 2 = 0"), "doc_id").join(
        docs.select("doc_id", "lang"), "doc_id").where("toxic = 1")
    shares = {r.lang: r.rejected for r in judged.groupBy("lang").agg(F.avg((~F.col("accepted")).cast("int")).alias("rejected")).collect()}
    assert set(shares) == {"de", "en", "es", "fr"} and min(shares.values()) > 0.6
    assert len(abusive_words(docs, labels.limit(0))) == 0


def test_learning_words_leaves_no_copies_of_texts(spark):
    def files():
        return set(glob.glob(checkpoint_root(spark).removeprefix("file:") + "/streamtally/**/*.parquet", recursive=True))

    before = files()
    docs = table(spark, [f"{sentence(k, 20)} {'marked' if k < 4 else 'plain'}" for k in range(12)])
    words = abusive_words(docs, docs.select("doc_id", (F.col("doc_id") < 4).cast("int").alias("toxic")))
    assert hash_words(pa.array(["marked"]))[0][0] in words and files() == before


ITEM = "In 2019 the farmer Miller bought 12 kg of apples from Jones and sold 7 kg of them in town for 30 dollars."


def test_benchmark_items_with_other_values(spark):
    other = ITEM.replace("2019", "1987").replace("Miller", "Baker").replace("12", "55").replace("kg", "pounds")
    mixed = ITEM.replace("7 kg", "7 pounds")  # one unit became two: another question
    docs = table(spark, [ITEM, f"So. {other} And on.", mixed, "Nothing but 12 kg of apples from Jones.", *ODD_TEXTS])
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, ""), (None, ITEM)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.windows, r.item_windows, r.reworded) for r in benchmark_leaks(docs, items).collect()}
    assert set(found) == {0, 1} and found[0] == (7, 19, 19, False) and found[1][3]
    assert without_leaks(docs, items).count() == 2 + len(ODD_TEXTS)
    start = "Miller keeps bees in the old garden behind the mill. Jones buys the honey every autumn for his shop."
    texts = [start, start.replace("Jones", "Baker"), f"{start.replace('Jones', 'Baker')} {start}"]
    found = benchmark_leaks(table(spark, texts * 2), spark.createDataFrame([(1, start)], "item_id long, text string")).collect()
    assert {r.doc_id: r.reworded for r in found} == {0: False, 1: True, 2: False, 3: False, 4: True, 5: False}
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TOKEN_TEXTS = ODD_TEXTS + [
    "it's (a) 's \n\nB\n\n c", "a×b ÷ c", "don't...no, ?!x\r\ny 1.5a3,b", "—x — y", "áb", "a  b ", " \xa0 a", "\0x y",
    "<|endoftext|> is text", *(sentence(3, 40) for _ in range(50)), sentence(4, 5000)]


def test_batches_keep_to_the_token_budget(spark, tmp_path, tokenizer_file):
    texts = TOKEN_TEXTS + ["\u4eca\u5929\u5929\u6c14\u5f88\u597d" * 200]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    rows = queries.length_bucket_batches(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert all(r.n_tokens <= r.padded_length and r.slot * r.padded_length < 16_384 for r in rows)


def test_tokens_round_trip(spark, tmp_path, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in TOKEN_TEXTS]
    ids, ends = Encoder(tokenizer.to_str()).encode(pa.array(TOKEN_TEXTS))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [x[:-1] for x in expected]
    path = str(tmp_path / "blocks")
    write_token_shards(table(spark, TOKEN_TEXTS).orderBy("text"), tokenizer_file, path)
    start = 0
    for row, own in zip(read_token_index(spark, path).orderBy("doc_id").collect(), expected, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    for row in spark.read.schema(BLOCKS).parquet(path).collect():
        block = Block(row.asDict())
        assert [len(block.expand(np.array([block.first + k]))) for k in range(len(block.left))] == block.lengths.tolist()
        for k, doc_id in enumerate(row.doc_ids):
            own = expected[doc_id]
            assert block.read(k).tolist() == own
            assert block.read(k, 3, 40).tolist() == own[3:40] and block.read(k, len(own) - 1).tolist() == [0]
