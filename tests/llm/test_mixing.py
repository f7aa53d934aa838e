import re
from collections import Counter
from math import exp, factorial, sqrt
from statistics import mean, variance

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantroom.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)

TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19600 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 16000, 'a', 'aaaa') AS text", source_expr
    )


def collect_rates(rates):
    return {row.source: row.rate for row in rates.collect()}


def test_sampling_rates_reflect_weights_temperature_and_sizes(docs):
    assert collect_rates(
        compute_sampling_rates(docs, {"web": 2, None: 2, "absent": 9})
    ) == pytest.approx({"web": 0.625, "books": 0, None: 25})
    assert collect_rates(
        compute_sampling_rates(docs, temperature=1, epochs=3)
    ) == pytest.approx({"web": 3, "books": 3, None: 3})
    length_based_rates = compute_sampling_rates(
        docs, {"web": 1, "books": 1}, size=F.length("text")
    )
    assert collect_rates(length_based_rates) == pytest.approx(
        {"web": 1, "books": 16000 / 14400, None: 0}
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_sample_counts_are_poisson_and_match_target_proportions(docs):
    mixed = mix_sources(
        docs, compute_sampling_rates(docs, {"web": 0.2, "books": 0.36, None: 0.44})
    )
    counts = dict(mixed.groupBy("doc_id").count().collect())
    for ids, rate in ((range(16_000), 0.25), (range(16_000, 19_600), 2)):
        observed = Counter(counts.get(doc_id, 0) for doc_id in ids)
        for count in range(5):
            expected = len(ids) * exp(-rate) * rate**count / factorial(count)
            assert abs(observed[count] - expected) < 4 * sqrt(expected)
    upsampled_counts = [counts[doc_id] for doc_id in range(19_600, 20_000)]
    assert mean(upsampled_counts) == pytest.approx(22, abs=1) and variance(
        upsampled_counts
    ) == pytest.approx(22, abs=6)


def test_high_sampling_rate_is_split_into_multiple_draws(spark):
    single_doc = make_df(spark, [(1, "text", "tiny")], **TYPES)
    assert mix_sources(
        single_doc, compute_sampling_rates(single_doc, epochs=5000)
    ).count() == pytest.approx(5000, abs=300)


def test_shuffle_is_global_deterministic_and_avoids_python_udfs(docs):
    rates = compute_sampling_rates(docs)
    mixed = mix_sources(docs, rates)
    rows = mixed.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert {row.source for row in rows[:100]} == {"web", "books", None}
    assert (
        rows
        == mix_sources(docs.repartition(7), rates).collect()
        != mix_sources(docs, rates, seed=1).collect()
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD", get_executed_plan(mixed) + get_executed_plan(rates)
    )


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    edge_case_df = with_conflicting_columns(make_df(spark, rows, **TYPES))
    mixed = mix_sources(
        edge_case_df, compute_sampling_rates(edge_case_df, epochs=12), numbered=False
    )
    row_counts = to_multiset(mixed.select(*TYPES, "copy"))
    assert mixed.columns == edge_case_df.columns and set(row_counts) == {
        (*row, "mine") for row in rows
    }
    assert next(count for row, count in row_counts.items() if row[0] == 9007) % 2 == 0


def test_empty_input_or_empty_weights_returns_no_rows(spark, docs):
    empty_df = make_df(spark, [], **TYPES)
    assert not mix_sources(empty_df, compute_sampling_rates(empty_df)).collect()
    assert not mix_sources(docs, compute_sampling_rates(docs, {})).collect()
