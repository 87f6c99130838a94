import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shoalkit.llm import exchange, shared_keys, tables
from shoalkit.llm.exchange import CompressedRecordLayout, RecordLayout, ShardRouter
from shoalkit.llm.texts import Texts, slices
from tests.llm.corpus import table

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAb \n\0é", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, offsets = (
        Texts.of(pa.array(["sliced off", *texts])[1:])
        .lower_ascii()
        .words()
        .shingles(width)
    )
    expected = []
    for text, count in zip(texts, np.diff(offsets), strict=True):
        words = (text or "").encode().lower().split()
        assert count == max(len(words) - width + 1, bool(words))
        expected += [tuple(words[start : start + width]) for start in range(count)]
    assert (
        len(set(zip(hashes.tolist(), expected, strict=True)))
        == len(set(expected))
        == len(set(hashes.tolist()))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    column = pa.array(["a" * 30, None, "", "b" * 5, "c" * 5, "d"])
    assert [(part.start, part.stop) for part in slices(column, 10)] == [
        (0, 1),
        (1, 5),
        (5, 6),
    ]


def test_deduplicate_by_id_keeps_last_text_and_all_columns(spark):
    docs = table(spark, ["a", "b", "b", None, "c"], [1, 1, 1, 2, None])
    deduped_df = tables.deduplicate_by_id(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_balanced_sample_keeps_all_rows_of_rare_label(spark):
    label_expr = "IF(id < 20, 'rare', IF(id < 3000, 'some', 'most')) AS label"
    examples = spark.range(30_000).selectExpr("id AS doc_id", label_expr)
    counts = dict(
        tables.balanced_sample(examples, 1020).groupBy("label").count().collect()
    )
    assert counts["rare"] == 20
    assert abs(counts["some"] - 500) < 80 and abs(counts["most"] - 500) < 80


@pytest.mark.parametrize("fan_out", [4096, 2])
def test_hot_key_is_salted_and_counted_exactly(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(shared_keys, "SHARD_RECORDS", 220)
    monkeypatch.setattr(shared_keys, "HOT_RECORDS", 100)
    monkeypatch.setattr(shared_keys, "SCOUTING_RATE", 4)
    docs = spark.range(10, 1510).select(
        col("id").alias("doc_id"), lit("x").alias("text")
    )
    input_layout = RecordLayout(key=np.int64, doc_id=np.int64)
    output_layout = RecordLayout(
        key=np.int64, doc_id=np.int64, count=np.int64, first_doc_id=np.int64
    )

    def extract_keys(doc_ids, _):
        return {"key": np.where(doc_ids % 3 == 0, -7, doc_ids // 2), "doc_id": doc_ids}

    assert shared_keys._find_hot_keys(docs, extract_keys, input_layout, 1500)[
        "key"
    ].tolist() == [-7]
    schema = "doc_id bigint, count bigint, first_doc_id bigint"
    result_df = shared_keys.map_shared_keys(
        docs,
        extract_keys,
        0,
        input_layout,
        output_layout,
        lambda records: [records],
        schema,
    )
    expected = [(doc_id, 500, 12) for doc_id in range(12, 1510, 3)]
    expected += [
        (doc_id, 2, doc_id & ~1)
        for doc_id in range(10, 1510)
        if doc_id % 3 and (doc_id ^ 1) % 3
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("fan_out", [4096, 2])
def test_compressed_records_are_routed_to_shards_unchanged(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(exchange, "RELAY_RECORDS", 3)
    ids = np.array([2**63 - 1, -(2**63), 0, 5, 5, -1, *range(100, 130)])
    records = {"doc_id": ids, "at": np.arange(len(ids))}
    router = ShardRouter(CompressedRecordLayout(doc_id=np.int64, at=np.int32), 7)
    single_partition_df = spark.range(1, numPartitions=1)
    packed_df = exchange.map_batches(
        single_partition_df,
        lambda batches: [router.pack(records, ids % 7) for _ in batches],
        router.schema,
    )
    schema = "doc_id bigint, at int, shards int"
    result_df = router.deliver(
        packed_df,
        lambda shard: [
            shard | {"shards": 0 * shard["at"] + len({*shard["doc_id"] % 7})}
        ],
        schema,
    )
    assert sorted(result_df.collect()) == sorted(
        (doc_id, i, 1) for i, doc_id in enumerate(ids.tolist())
    )


def test_split_by_candidate_ids_has_no_false_negatives_or_lost_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "SIEVE_WORDS", 4)
    docs = spark.range(-500, 500).toDF("doc_id")
    splits = tables.split_by_candidate_ids(docs, docs.filter("doc_id % 9 = 0"))
    candidate_ids, other_ids = ({row.doc_id for row in df.collect()} for df in splits)
    assert candidate_ids >= set(range(-495, 500, 9)) and len(other_ids) > 400
    assert sorted([*candidate_ids, *other_ids]) == list(range(-500, 500))
