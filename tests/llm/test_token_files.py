"""Token files against ids that the tokenizers library gives for whole texts."""

import os
import random

from tokenizers import Tokenizer

from dailymart.llm import token_files


def library_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


def test_files_hold_the_library_ids_in_order(spark, scratch):
    rng = random.Random(6)
    parts = ["It's", " ", "\n", "ΟΔΟΣ", "é", " ́", "12.5", " ", "漢字", "<|endoftext|>", "\x1f", "-- ", "Straße"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25))), 1) for i in rng.sample(range(10_000), 120)]
    rows += [(20_000, None, 1), (20_001, "", 1), (20_002, "long " * 50_000, None), (-5, "first", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, before int")
    path = f"{scratch}/ids"
    token_files.write_token_ids(docs, path)
    found = {r.doc_id: r for r in token_files.read_token_ids(spark, path).collect()}
    place = 0
    for doc_id, text, _ in sorted(rows):
        ids = library_ids(text)
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids) == (place, len(ids), ids)
        place += len(ids)
    assert len(found) == len(rows)
    assert token_files.read_token_ids(spark, path).where("doc_id = 20001").count() == 1

    spark.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    try:
        token_files.write_token_ids(docs, f"{scratch}/short")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert {r.doc_id: r.start for r in token_files.read_token_ids(spark, f"{scratch}/short").collect()} == {k: r.start for k, r in found.items()}


def test_repeated_rows_null_ids_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(3, "b a"), (3, "b a"), (None, "c")], "doc_id bigint, text string")
    token_files.write_token_ids(docs, f"{scratch}/some")
    found = token_files.read_token_ids(spark, f"{scratch}/some").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in found] == [(None, 0), (3, 2), (3, 5)]
    token_files.write_token_ids(docs.limit(0), f"{scratch}/none")
    assert token_files.read_token_ids(spark, f"{scratch}/none").count() == 0


def test_marks_after_words_that_an_earlier_batch_held():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    stems = ["(foo)", "etc.", "wait..", '"so"', "it's", "é", "12", "x²", "漢字", "a-", "…", "BELEDİYESİ", "İ"]
    for texts in (stems, [s + "." for s in stems], [s + "," for s in stems], [s + ".," for s in stems]):
        ids, starts = encoder.encode([t.encode() for t in texts], token_files.END_ID)
        found = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        assert found == [library_ids(t) for t in texts]
