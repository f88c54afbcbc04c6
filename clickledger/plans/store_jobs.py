"""Keyed-store jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds one command log per store: ``cell_ops``, ``set_ops``, ``score_ops``,
``attr_ops``, ``value_ops`` and ``list_ops``. Every job rebuilds the store's state from the
whole log and reads it the way a service would: point reads for every key the log
mentions, ranges, leaderboards, set algebra, retention trims and audits. Jobs that produce
a new state write it as a table under the shared checkpoint folder and return that table.
"""

from __future__ import annotations

import datetime as dt
import secrets
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.keyed import attrs, cells, lists, scores, sets, values
from clickledger.operators.keyed.common import matches_glob
from clickledger.sources.tables import read_table, save_table

# End of the logged period: state is read as of this instant.
PERIOD_END = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
PERIOD_DAYS = [(PERIOD_END - dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(14, 0, -1)]
# Retention keeps what belongs to the last seven days of the period.
RETAINED_FROM = PERIOD_END - dt.timedelta(days=7)
ALL_VISITORS = "uv:all"


# ---- wide-column cells ---------------------------------------------------------------

def cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cell table: newest put per cell, family deletes applied."""
    return save_table(cells.cell_state(read_table(spark, data_dir, "cell_ops")), "cell-state")


def cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point reads of the profile cells of users 999 to 1002."""
    wanted = spark.createDataFrame(
        [(r, f, q) for r, (f, q) in product(["999", "1000", "1001", "1002"],
                                            [("info1", "name"), ("info1", "city"),
                                             ("info2", "age"), ("stats", "visits")])],
        "row_key string, family string, qualifier string")
    # Only commands on the requested rows and families matter.
    ops = read_table(spark, data_dir, "cell_ops").join(
        wanted.select("row_key", "family").distinct(), ["row_key", "family"], "left_semi")
    return cells.cell_lookup(cells.cell_state(ops), wanted)


def cell_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current cells from row key '1001' on, in byte order."""
    return cells.cell_range_scan(cells.cell_state(read_table(spark, data_dir, "cell_ops")), "1001")


# ---- membership sets -----------------------------------------------------------------

def _set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "set_ops")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets.set_state(_set_ops(spark, data_dir))


def set_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current membership table."""
    return save_table(_members(spark, data_dir), "set-state")


def set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every set the log names, 0 for sets that do not exist."""
    ops = _set_ops(spark, data_dir)
    return sets.set_sizes(sets.set_state(ops), sets.named_keys(ops))


def set_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of every (key, member) pair the log mentions."""
    ops = _set_ops(spark, data_dir)
    return sets.set_contains(sets.set_state(ops), ops.select(*sets.PAIR).distinct())


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of 1 March (any category) together with all visitors."""
    which = (F.col("key") == ALL_VISITORS) | F.col("key").startswith("uv:20260301:")
    return sets.set_union(_members(spark, data_dir), which)


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor set, the members also in the all-visitors set."""
    return sets.set_intersect_with(_members(spark, data_dir), ALL_VISITORS)


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor set, the members missing from the all-visitors set."""
    return sets.set_difference_with(_members(spark, data_dir), ALL_VISITORS)


def set_union_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each day's union of category visitor sets as the day's visitor set."""
    members = _members(spark, data_dir)
    dests = spark.createDataFrame([(f"uv:{d}",) for d in PERIOD_DAYS], "key string")
    day_of = F.regexp_extract("key", r"^uv:([0-9]{8}):", 1)
    unions = (members.where(day_of.isin(PERIOD_DAYS))
              .select(F.concat(F.lit("uv:"), day_of).alias("key"), "member"))
    return save_table(sets.store_sets(members, dests, unions), "set-union-store")


def _store_derived(members: DataFrame, derived: DataFrame, prefix: str) -> DataFrame:
    """Store ``derived`` sets under ``prefix`` plus their source's key; returns the stored sets.

    Every set but the all-visitors set has such a destination, and its earlier contents go.
    """
    named = F.concat(F.lit(prefix), "key").alias("key")
    dests = members.where(F.col("key") != ALL_VISITORS).select(named).distinct()
    stored = save_table(sets.store_sets(members, dests, derived.select(named, "member")), "set-store")
    return stored.join(dests, "key", "left_semi").select(*sets.PAIR)


def set_intersect_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each visitor set's overlap with all visitors under ``both:<key>``."""
    members = save_table(_members(spark, data_dir), "set-members")
    return _store_derived(members, sets.set_intersect_with(members, ALL_VISITORS), "both:")


def set_difference_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each visitor set's members missing from all visitors under ``only:<key>``."""
    members = save_table(_members(spark, data_dir), "set-members")
    return _store_derived(members, sets.set_difference_with(members, ALL_VISITORS), "only:")


def everyday_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who came on every day of the period, whatever the category."""
    days = spark.createDataFrame([(f"uv:{d}",) for d in PERIOD_DAYS], "key string")
    return sets.set_intersect_all(set_union_store(spark, data_dir), days)


def single_category_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each daily category visitor set, the members in no other category's set of that day."""
    day = F.regexp_extract("key", r"(?s)^uv:([0-9]{8}):.+$", 1)
    return sets.set_only_in_one(_members(spark, data_dir), F.when(day != "", day))


def set_move_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smove of the log with whether it moved the member."""
    return sets.move_audit(_set_ops(spark, data_dir))


def set_sample_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one member of every set; the sets without it are written as a table."""
    drawn = save_table(sets.sample_pop(_members(spark, data_dir), secrets.randbits(63)), "set-sample-pop")
    save_table(drawn.where(~F.col("popped")).select(*sets.PAIR), "set-after-pop")
    return drawn


# ---- leaderboards --------------------------------------------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_state(read_table(spark, data_dir, "score_ops"))


def _score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_ops").select(*scores.PAIR).distinct()


def score_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score table."""
    return save_table(_scores(spark, data_dir), "score-state")


def score_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per board, and how many score between 0 and 10."""
    return scores.score_count(_scores(spark, data_dir), 0.0, 10.0)


def score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every (key, member) the log mentions, 0.0 when absent."""
    return scores.score_lookup(_scores(spark, data_dir), _score_pairs(spark, data_dir))


def score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank from the bottom and from the top of every mentioned member."""
    return scores.score_rank(_scores(spark, data_dir), _score_pairs(spark, data_dir))


def score_rank_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three members of every board."""
    return scores.score_top(_scores(spark, data_dir), 3)


def score_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members scoring between 10 and 20, in board order."""
    return scores.score_value_range(_scores(spark, data_dir), 10.0, 20.0)


def score_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards without their two lowest members, written as a table."""
    return save_table(scores.score_trim_lowest(_scores(spark, data_dir), 2), "score-trim")


def score_trim_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards without the members scoring between 10 and 20, written as a table."""
    return save_table(scores.score_remove_score_range(_scores(spark, data_dir), 10.0, 20.0), "score-trim-by-score")


def board_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards without the daily category boards older than seven days, written as a table."""
    day = F.regexp_extract("key", r"^top:cat:([0-9]{8}):", 1)
    kept = (day == "") | (day >= RETAINED_FROM.strftime("%Y%m%d"))
    return save_table(_scores(spark, data_dir).where(kept), "board-retention")


# ---- entity attributes ---------------------------------------------------------------

def _attr_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attr_ops")


def attr_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attribute table; failed increments are written to a report table."""
    ops = _attr_ops(spark, data_dir)
    save_table(attrs.attr_errors(ops), "attr-failed-increments")
    return save_table(attrs.attr_state(ops), "attr-state")


def entity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of the entities that had a command in the last seven days, written as a table."""
    ops = read_table(spark, data_dir, "attr_ops")
    active = ops.where(F.col("ts") >= F.lit(RETAINED_FROM)).select("key").distinct()
    return save_table(attrs.attr_state(ops).join(active, "key", "left_semi"), "entity-retention")


def attr_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and presence of every (key, field) the log mentions."""
    ops = read_table(spark, data_dir, "attr_ops")
    return attrs.attr_lookup(attrs.attr_state(ops),
                             ops.select(*attrs.FIELD).distinct())


def attr_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's attribute map, field names and size."""
    return attrs.attr_collect(attrs.attr_state(_attr_ops(spark, data_dir)))


# ---- ordered lists -------------------------------------------------------------------

def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.list_state(lists.list_replay(read_table(spark, data_dir, "list_ops")))


def list_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current list table."""
    return save_table(_lists(spark, data_dir), "list-state")


def seq_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every list the log names, 0 when it does not exist."""
    keys = read_table(spark, data_dir, "list_ops").select("key").distinct()
    return lists.list_lengths(_lists(spark, data_dir), keys)


def seq_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last three elements of every list."""
    return lists.list_range(_lists(spark, data_dir), -3, -1)


def seq_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list cut to its five head elements, written as a table."""
    return save_table(lists.list_range(_lists(spark, data_dir), 0, 4), "list-trim")


def member_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list's elements in byte order."""
    return lists.list_sorted(_lists(spark, data_dir))


# ---- keyed values --------------------------------------------------------------------

def _value_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_ops")


def _value_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return values.value_replay(_value_ops(spark, data_dir), PERIOD_END)


def value_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys at the end of the period, written as a table."""
    return save_table(values.value_state(_value_replay(spark, data_dir)), "value-state")


def key_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds left for every key the log names (-1 no deadline, -2 absent)."""
    state = values.value_state(_value_replay(spark, data_dir))
    return values.key_ttl(state, values.named_keys(_value_ops(spark, data_dir)), PERIOD_END)


def key_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every key the log names is live at the end of the period."""
    state = values.value_state(_value_replay(spark, data_dir))
    return values.key_exists(state, values.named_keys(_value_ops(spark, data_dir)))


def key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live session keys ending in 0 or 5 (glob ``sess:*[05]``)."""
    state = values.value_state(_value_replay(spark, data_dir))
    return state.where(matches_glob(F.col("key"), "sess:*[05]")).select("key")


def value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every key the log names, null when not live."""
    state = values.value_state(_value_replay(spark, data_dir))
    return values.value_lookup(state, values.named_keys(_value_ops(spark, data_dir)))


def value_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain set with the value it replaced."""
    return values.value_previous(_value_replay(spark, data_dir))


def value_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter after every increment or decrement (null when it failed)."""
    return values.value_running_total(_value_replay(spark, data_dir))


def value_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length, first four and last two bytes of every live value."""
    return values.value_slice(values.value_state(_value_replay(spark, data_dir)))


def key_expire_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expiry of a keyed value during the period, with its time."""
    return values.expiry_sweep(_value_ops(spark, data_dir), PERIOD_END)


def store_command_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands of the value, attribute and list logs that failed and changed nothing."""
    parts = [
        ("value", values.value_errors(_value_replay(spark, data_dir))),
        ("attr", attrs.attr_errors(_attr_ops(spark, data_dir))),
        ("list", lists.list_errors(lists.list_replay(read_table(spark, data_dir, "list_ops")))),
    ]
    out = None
    for store, df in parts:
        df = df.select(F.lit(store).alias("store"), "seq", "op", "key")
        out = df if out is None else out.unionByName(df)
    return out
