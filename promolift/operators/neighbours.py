"""K-nearest-neighbour donor search for imputing missing profile values, without an all-pairs comparison.

Distance is the root mean squared difference over the features that two rows share, scaled up to
all four. Tenure is always known; gender, age and income may each be missing.

1. A *space* is a donor's set of known features, together with the subset that it shares with a
   receiver. Within one space the distance is Euclidean. Donors with identical coordinates differ
   only in id, so only the k smallest ids are kept. Identical receivers are deduplicated.
2. The donors in each space are indexed along a Z-order curve, which mostly keeps nearby points
   adjacent. Every 16 consecutive donors form a leaf *group*, every 16 groups a parent group, and so
   on up to the root, which covers the whole space. Each group stores its donors' bounding box.
3. Each missing value runs a branch-and-bound search from the roots, with one join per tree level.
   The first k donors of a group, its *witnesses*, give an upper bound on the distance to the k-th
   neighbour. A group whose bounding box lies beyond the tightest bound holds no neighbour and is pruned.

Most groups are pruned at each level, so the cost per missing value is roughly logarithmic in the
number of donors.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    lag,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from promolift.functions.bits import z_order
from promolift.functions.clock import DAYS_PER_MONTH
from promolift.operators import skew
from promolift.session import get_parallelism
from promolift.sources.scratch import materialize
from promolift.sources.tables import create_small_dataframe

NUM_NEIGHBOURS = 5

# Feature sets are bitmasks, and a space is encoded as 8 * (donor mask) + (shared mask).
FEATURE_BITS = {"gender": 1, "age": 2, "income": 4}

_KNOWN_FEATURES_MASK_SQL = " + ".join(
    f"IF({name} IS NULL, 0, {bit})" for name, bit in FEATURE_BITS.items()
)
_PROFILE_COLUMNS = ("months_since_join", *FEATURE_BITS)
_AXES = (*FEATURE_BITS, "days")
_MISSING_CELL_KEY = ("point_key", "feature")
_MIN_GROUP_BITS = 4
_CURVE_BITS = 10
_MAX_CONCURRENT_BATCHES = 20
# The search clamps larger values to this limit, so donors beyond it tie in rank.
_MAX_COORDINATE = 1e150


def point_key() -> Column:
    """Build a string key shared by rows with identical features, and therefore identical donors."""
    key_parts = (
        coalesce(col(name).cast("string"), lit("")) for name in _PROFILE_COLUMNS
    )
    return concat_ws("|", *key_parts).alias("point_key")


def has_missing_feature() -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in FEATURE_BITS))


def find_nearest_donors(
    receivers: DataFrame,
    donors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    approximation_factor: float = 1.0,
) -> DataFrame:
    """Find the k nearest donors for each distinct receiver ``point_key`` and missing ``feature``.

    Both tables hold profile features with a non-null tenure. A donor must have the feature, so a row
    never matches itself. Ties go to the smaller id. An ``approximation_factor`` above 1 expands fewer
    groups; the farthest donor is then at most that many times as far as in the exact result.
    """
    indexed_donors, space_sizes = _index_donors(donors, k)
    donor_count = sum(space_sizes)
    fanout_bits = max(_MIN_GROUP_BITS, k.bit_length())

    searches = _init_searches(receivers)
    levels = range(fanout_bits, max(space_sizes, default=0).bit_length(), fanout_bits)
    leaf_groups = (
        materialize(_build_leaf_groups(indexed_donors, fanout_bits, k), "donor-groups")
        if levels
        else None
    )
    for level_bits in reversed(levels):
        expanded = _expand_groups(
            searches,
            _build_level_groups(leaf_groups, level_bits, fanout_bits),
            donor_count >> level_bits,
        )
        searches = _prune_groups(expanded, approximation_factor).select(
            searches.columns
        )

    feature_values = create_map(
        *(item for name in FEATURE_BITS for item in (lit(name), name))
    )
    donor_points = indexed_donors.select(
        "donor_id",
        *FEATURE_BITS,
        col("at").alias("spot"),
        _group_id(fanout_bits).alias("parent"),
    )
    income_term, other_terms = _score_terms("at.{0} - spot.{0}")
    rank_window = Window.partitionBy(*_MISSING_CELL_KEY).orderBy(
        "score", "residue", "donor_id"
    )
    return (
        _expand_groups(searches, donor_points, donor_count)
        .selectExpr("*", f"{income_term} AS large", f"{other_terms} AS small")
        # A huge income difference would round away the other terms; the residue recovers that rounding error.
        .selectExpr(
            "*",
            "large + small AS score",
            "small - ((large + small) - large) AS residue",
        )
        .where("score <= bound")
        .withColumn("donor_rank", row_number().over(rank_window))
        .where(col("donor_rank") <= k)
        .select(
            *_MISSING_CELL_KEY,
            "donor_rank",
            "donor_id",
            _distance().alias("distance"),
            feature_values[col("feature")].alias("donor_value"),
        )
    )


def _distance() -> Column:
    """Convert a score to a distance. An income too large to square dominates, so its difference is used directly."""
    exceeds_max_coordinate = expr(
        f"space & {FEATURE_BITS['income']} != 0 AND greatest(abs(income), abs(own_income)) > {_MAX_COORDINATE}"
    )
    income_distance = expr(
        "abs(income - own_income) * sqrt(4 / (1 + bit_count(space & 7)))"
    )
    score_distance = sqrt(col("score") / 3) / DAYS_PER_MONTH
    return when(
        exceeds_max_coordinate & (col("income") != col("own_income")), income_distance
    ).otherwise(score_distance)


def _score_terms(diff_template: str) -> tuple[str, str]:
    """Return SQL for a score's income term and its other terms, given the difference along axis ``{0}``.

    A score is the squared distance times 2,700, which is a whole number, so equal distances tie exactly.
    """
    gender, age, income, days = (
        f"pow({diff_template.format(axis)}, 2)" for axis in _AXES
    )
    weight = "12 / (1 + bit_count(space & 7))"
    scale = DAYS_PER_MONTH**2
    return (
        f"{weight} * {scale} * {income}",
        f"{weight} * ({scale} * ({gender} + {age}) + {days})",
    )


def _coordinates() -> Column:
    """Return a row's coordinates in its space: 0 for unshared features, the rest clamped so squares stay finite."""
    feature_exprs = (
        f"IF(space & {bit} = 0, 0, least(greatest({name}, -{_MAX_COORDINATE}), {_MAX_COORDINATE})) AS {name}"
        for name, bit in FEATURE_BITS.items()
    )
    return expr(
        f"struct({', '.join(feature_exprs)}, rint(months_since_join * {DAYS_PER_MONTH}) AS days) AS at"
    )


def _select_candidate_donors(donors: DataFrame, k: int) -> DataFrame:
    """Keep the donors that may be among the first k at their coordinates.

    ``chances`` has a bit set for each shared feature mask under which the donor qualifies. Donors with
    identical coordinates have the same tenure in every space, so one sort co-locates them before they
    are exploded into spaces. Also partitioning by id spreads a skewed tenure over several tasks.
    """

    def flag_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chunks are processed independently, so a point that spans several keeps up to k candidates in each.
        while buffered_batches := list(islice(batches, _MAX_CONCURRENT_BATCHES)):
            chunk = pa.Table.from_batches(buffered_batches)
            pdf = chunk.select(["known", *_PROFILE_COLUMNS]).to_pandas()
            candidate_masks = np.zeros(len(chunk), np.int32)
            for shared_mask in range(7):
                group_cols = [
                    "known",
                    "months_since_join",
                    *(name for name, bit in FEATURE_BITS.items() if shared_mask & bit),
                ]
                candidate_masks[
                    pdf.groupby(group_cols, sort=False, dropna=False)
                    .cumcount()
                    .to_numpy()
                    < k
                ] |= (1 << shared_mask)
            yield from chunk.append_column(
                "chances", pa.array(candidate_masks)
            ).to_batches()

    sort_cols = ("months_since_join", "donor_id")
    profiles = donors.selectExpr(
        "id AS donor_id", *_PROFILE_COLUMNS, f"{_KNOWN_FEATURES_MASK_SQL} AS known"
    ).where("known > 0")
    sorted_profiles = profiles.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    flagged = sorted_profiles.mapInArrow(
        flag_candidates, f"{profiles.schema.toDDL()}, chances int"
    )
    return materialize(flagged.where("chances > 0"), "contenders")


def _project_donors(candidates: DataFrame) -> DataFrame:
    """Explode each donor into the spaces where it is a candidate and can supply a feature, adding its Z-order ``position``."""
    spaces = (
        [
            8 * donor_mask + shared_mask
            for shared_mask in range(donor_mask)
            if shared_mask & donor_mask == shared_mask
        ]
        for donor_mask in range(8)
    )
    spaces_by_mask_sql = ", ".join(
        f"array({', '.join(map(str, space_ids))})" for space_ids in spaces
    )
    axes = {"x": "at.income", "y": "at.age", "z": "months_since_join"}
    # In practice only income exceeds the interleaved bit width, so its upper bits prefix the Z-order value.
    upper_bits = expr(
        f"shiftleft(bigint(space), 52) + shiftleft(shiftright(x, {_CURVE_BITS}), {3 * _CURVE_BITS})"
    )
    return (
        candidates.selectExpr(
            "*", f"explode(array({spaces_by_mask_sql})[known]) AS space"
        )
        .where("getbit(chances, space & 7) = 1")
        .select("*", _coordinates())
        .selectExpr(
            "*",
            *(
                f"bigint(least(greatest({value}, 0), 4e9)) AS {name}"
                for name, value in axes.items()
            ),
        )
        .withColumn("position", upper_bits + z_order(list(axes), _CURVE_BITS))
    )


def _index_donors(donors: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Return at most k donors per point, indexed by ``number`` within their space, and the size of each space."""
    coordinate_cols = {f"at_{axis}": col(f"at.{axis}") for axis in _AXES}
    slice_window = Window.partitionBy("slice", "space").orderBy(
        "position", *coordinate_cols, "donor_id"
    )
    point = struct("position", *coordinate_cols)
    top_k_donors = materialize(
        skew.with_slice(
            _project_donors(_select_candidate_donors(donors, k)), "position"
        )
        .withColumns(coordinate_cols)
        .withColumn("is_surplus", lag(point, k).over(slice_window).eqNullSafe(point))
        .where("NOT is_surplus")
        .select(
            "donor_id",
            *_PROFILE_COLUMNS,
            "space",
            "slice",
            row_number().over(slice_window).alias("place"),
        ),
        "donors",
    )
    # Safe to collect: there are 19 spaces, and at most MAX_SLICES slices across all of them.
    space_sizes, offset_rows = {}, []
    for space, slice_id, count in sorted(
        top_k_donors.groupBy("space", "slice").count().collect()
    ):
        offset_rows.append((space, slice_id, space_sizes.get(space, 0)))
        space_sizes[space] = space_sizes.get(space, 0) + count
    offsets = broadcast(
        create_small_dataframe(
            donors.sparkSession, offset_rows, "space int, slice int, start long"
        )
    )
    indexed_donors = top_k_donors.join(offsets, ["space", "slice"]).select(
        "*", _coordinates(), expr("start + place - 1 AS number")
    )
    return indexed_donors, list(space_sizes.values())


def _init_searches(receivers: DataFrame) -> DataFrame:
    """Start a search for each distinct missing value at the roots of the four spaces whose donors have that feature."""
    feature_structs_sql = ", ".join(
        f"struct('{name}' AS feature, {bit} AS bit)"
        for name, bit in FEATURE_BITS.items()
    )
    return (
        receivers.where(has_missing_feature())
        .select(point_key(), *_PROFILE_COLUMNS)
        .distinct()
        .repartition(get_parallelism(receivers.sparkSession), "point_key")
        .selectExpr(
            "*",
            f"{_KNOWN_FEATURES_MASK_SQL} AS known",
            f"inline(array({feature_structs_sql}))",
        )
        .selectExpr("*", "explode(sequence(1, 7)) AS offered")
        .where("known & bit = 0 AND offered & bit != 0")
        .selectExpr("*", "8 * offered + (offered & known) AS space")
        .select(
            *_MISSING_CELL_KEY,
            "space",
            _coordinates(),
            col("income").alias("own_income"),
        )
        .withColumns({"group": col("space").cast("long"), "bound": lit(math.inf)})
    )


def _group_id(level_bits: int) -> Column:
    """Return the id of a donor's group of size 2 ** ``level_bits``. A root group's id equals its space id."""
    return expr(f"shiftright(number, {level_bits}) * 64 + space")


def _build_leaf_groups(
    indexed_donors: DataFrame, fanout_bits: int, k: int
) -> DataFrame:
    """Build the leaf groups, keyed by their first ``number``, with bounding boxes for all donors and for the witnesses."""
    is_witness = f"number % {2**fanout_bits} < {k}"

    def bbox_corner(agg_func: str, condition: str = "true") -> Column:
        return struct(
            *(
                expr(f"{agg_func}(IF({condition}, at.{axis}, NULL)) AS {axis}")
                for axis in _AXES
            )
        )

    return indexed_donors.groupBy(
        "space", expr(f"number - number % {2**fanout_bits}").alias("number")
    ).agg(
        bbox_corner("min").alias("low"),
        bbox_corner("max").alias("high"),
        bbox_corner("min", is_witness).alias("witness_low"),
        bbox_corner("max", is_witness).alias("witness_high"),
        (F.count("*") >= k).alias("has_witnesses"),
    )


def _build_level_groups(
    leaf_groups: DataFrame, level_bits: int, fanout_bits: int
) -> DataFrame:
    """Build one tree level. Each group merges its leaves' bounding boxes and takes the first leaf's witnesses."""
    with_group_ids = leaf_groups.withColumns(
        {"parent": _group_id(level_bits + fanout_bits), "group": _group_id(level_bits)}
    )
    if level_bits == fanout_bits:
        return with_group_ids.drop("space", "number")
    is_first_leaf = f"number % {2**level_bits} = 0"

    def bbox_corner(agg_func: str, col_name: str, condition: str = "true") -> Column:
        axis_bounds = (
            expr(f"{agg_func}(IF({condition}, {col_name}.{axis}, NULL)) AS {axis}")
            for axis in _AXES
        )
        return struct(*axis_bounds).alias(col_name)

    return with_group_ids.groupBy("parent", "group").agg(
        bbox_corner("min", "low"),
        bbox_corner("max", "high"),
        bbox_corner("min", "witness_low", is_first_leaf),
        bbox_corner("max", "witness_high", is_first_leaf),
        bool_or("has_witnesses").alias("has_witnesses"),
    )


def _expand_groups(
    searches: DataFrame, children: DataFrame, child_count: int
) -> DataFrame:
    """Join each search to the children of its current group. The join key can be heavily skewed."""
    searches = searches.withColumnRenamed("group", "parent")
    if child_count <= skew.MAX_BROADCAST_ROWS:
        return searches.join(broadcast(children), "parent")
    return skew.salted_lookup_join(
        materialize(searches, "searches"),
        children,
        "parent",
        spread_by="point_key",
        how="inner",
    )


def _prune_groups(expanded: DataFrame, approximation_factor: float) -> DataFrame:
    """Tighten each missing value's upper bound, keeping the groups that could improve it and the one that sets it."""
    lower_bound_sql = " + ".join(
        _score_terms("greatest(low.{0} - at.{0}, at.{0} - high.{0}, 0)")
    )
    upper_bound_sql = " + ".join(
        _score_terms("greatest(at.{0} - witness_low.{0}, witness_high.{0} - at.{0})")
    )
    return (
        expanded.selectExpr(
            "*",
            f"{lower_bound_sql} AS nearest",
            f"IF(has_witnesses, {upper_bound_sql}, NULL) AS proves",
        )
        .where("nearest <= bound")
        .withColumn(
            "bound",
            least(
                "bound", F.min("proves").over(Window.partitionBy(*_MISSING_CELL_KEY))
            ),
        )
        .where(f"nearest * {approximation_factor**2}D <= bound OR proves = bound")
    )
