from fleetmart.llm.prefilter import may_be_among
from tests.llm.building import make_df


def hashes(spark, count: int):
    return spark.range(count).selectExpr("xxhash64(id) AS digest")


def test_no_false_negatives_and_few_false_positives(cluster_like):
    members_df = hashes(cluster_like, 50_000)
    candidates_df = hashes(cluster_like, 200_000).filter(
        may_be_among(members_df, "digest")
    )
    assert members_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 50_500


def test_handles_boundary_values_duplicates_nulls_and_empty_input(spark):
    boundary_values = [-(1 << 63), -1, 0, 0, (1 << 63) - 1]
    digests_df = make_df(
        spark, [(value,) for value in [*boundary_values, None]], "digest bigint"
    )
    assert (
        sorted(
            row.digest
            for row in digests_df.filter(may_be_among(digests_df, "digest")).collect()
        )
        == boundary_values
    )
    assert digests_df.filter(may_be_among(hashes(spark, 0), "digest")).isEmpty()
