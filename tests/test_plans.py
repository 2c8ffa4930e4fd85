"""Physical plan checks for predicate pushdown, column pruning and shuffles."""

import re

import pytest

from leanrows.limits import ROWS_PER_RANGE
from leanrows.queries import generation, narrowing, rows, storage, summaries, windows
from tests.comparing import partition_sizes, physical_plan


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


def test_selected_summary_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = physical_plan(summaries.selected_summary(spark, sample_dir))
    assert "GreaterThan(value_b,30.0)" in plan and "EqualTo(category_b,high)" in plan
    assert "ReadSchema: struct<value_a:float>" in plan and "value_d" not in plan


def test_top_k_pushes_down_row_id_filter(spark, sample_dir):
    assert "PushedFilters: [In(row_id" in physical_plan(
        summaries.top_k(spark, sample_dir)
    )


@parametrize_queries(
    rows.filter_compare,
    storage.compact_to_wide,
    narrowing.downcast_floats,
    generation.generate_partitioned,
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert not find_shuffles(plan) and "Python" not in plan


@parametrize_queries(
    windows.row_ordinal,
    windows.time_ordered_features,
    windows.pct_change_over_gaps,
    storage.union_by_name,
)
def test_global_ordering_shuffles_once_into_balanced_partitions(
    spark, sample_dir, configure, query
):
    configure(ROWS_PER_RANGE, 1_500)
    result_df = query(spark, sample_dir)
    assert len(find_shuffles(physical_plan(result_df))) == 1
    assert max(partition_sizes(result_df.checkpoint())) < 2_000
