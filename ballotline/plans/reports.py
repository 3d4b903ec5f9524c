"""Dashboard reports over the stored votes, voters and candidates.

A vote is a distinct (voter_id, candidate_id, voting_time) row of the vote log:
replayed loads store exact repeats, which count once.  Votes are pre-aggregated per
(voter, candidate) before they meet the voters table, and a voter stored several
times contributes one profile (see `voter_profiles`), so repeated register rows never
multiply counts and a voter with very many votes never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.functions.fields import utc_hour
from ballotline.functions.stats import chi_square_p_value
from ballotline.operators.votes import distinct_votes, voter_profiles, votes_with_profile
from ballotline.session import tables


def _all() -> Window:
    """A window over the whole (already aggregated, small) frame."""
    return Window.partitionBy()


def _share(count: str, over: Window) -> Column:
    return F.try_divide(F.col(count).cast("double"), F.sum(count).over(over))


def roster_names(roster: DataFrame) -> DataFrame:
    """Candidate id to its least non-null full name."""
    return roster.groupBy(F.col("id").alias("candidate_id")).agg(F.min("full_name").alias("full_name"))


def count_votes_per_candidate(vote_log: DataFrame, roster: DataFrame) -> DataFrame:
    """Votes, distinct voters and share per candidate, roster candidates without votes included."""
    per = distinct_votes(vote_log).groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("votes"), F.countDistinct("voter_id").alias("voters")
    )
    names = roster_names(roster).withColumn("_known", F.lit(True))
    joined = per.join(names, "candidate_id", "full_outer")
    out = joined.select(
        "candidate_id",
        "full_name",
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce("voters", F.lit(0)).cast("bigint").alias("voters"),
        F.coalesce("_known", F.lit(False)).alias("known"),
    )
    return out.select("candidate_id", "full_name", "votes", "voters", _share("votes", _all()).alias("share"), "known")


def count_vote_share_by_state(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    per = votes_with_profile(vote_log, register).groupBy("state", "candidate_id").agg(F.sum("votes").alias("votes"))
    return per.select("state", "candidate_id", "votes", _share("votes", Window.partitionBy("state")).alias("share"))


def count_votes_by_gender(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    return votes_with_profile(vote_log, register).groupBy("gender", "candidate_id").agg(F.sum("votes").alias("votes"))


def count_votes_by_age_band(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    return votes_with_profile(vote_log, register).groupBy("band", "candidate_id").agg(F.sum("votes").alias("votes"))


def hourly_votes(vote_log: DataFrame) -> DataFrame:
    """Distinct votes per (hour, candidate_id); hours without votes have no row."""
    return (
        distinct_votes(vote_log)
        .groupBy(utc_hour(F.col("voting_time")).alias("hour"), "candidate_id")
        .agg(F.count(F.lit(1)).alias("votes"))
    )


def log_end(vote_log: DataFrame) -> Column:
    """The end of the last hour with votes, as a subquery that aggregates in every task."""
    return utc_hour(vote_log.agg(F.max("voting_time")).scalar()) + F.expr("INTERVAL 1 HOUR")


def cumulative_hourly_votes(vote_log: DataFrame) -> DataFrame:
    """Every hour from the first to the last hour with votes, for every candidate, with running totals.

    The hour grid is generated per candidate from the span's bounds (a sequence per
    candidate row), and the running sums are windows over each candidate's hours and
    each hour's candidates; both are bounded by the time span, not by the votes.
    """
    hourly = hourly_votes(vote_log)
    first, last = (utc_hour(vote_log.agg(bound("voting_time")).scalar()) for bound in (F.min, F.max))
    grid = hourly.select("candidate_id").distinct().select(
        "candidate_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    filled = grid.join(hourly, ["hour", "candidate_id"], "left").select(
        "hour", "candidate_id", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes")
    )
    running = filled.withColumn(
        "running_votes",
        F.sum("votes").over(Window.partitionBy("candidate_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return running.select(
        "hour",
        "candidate_id",
        "votes",
        F.col("running_votes").cast("bigint").alias("running_votes"),
        _share("running_votes", Window.partitionBy("hour")).alias("running_share"),
    )


def leading_candidates(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    """Leader, runner-up and margin per state (null state left out)."""
    per = count_vote_share_by_state(vote_log, register).where(F.col("state").isNotNull())
    ranked = per.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("state").orderBy(F.desc("votes"), F.asc("candidate_id")))
    ).where(F.col("_rank") <= 2)
    out = ranked.groupBy("state").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("candidate_id"))).alias("leader"),
        F.max(F.when(F.col("_rank") == 1, F.col("votes"))).alias("leader_votes"),
        F.max(F.when(F.col("_rank") == 2, F.col("candidate_id"))).alias("runner_up"),
        F.max(F.when(F.col("_rank") == 2, F.col("votes"))).alias("runner_up_votes"),
    )
    return out.select(
        "state",
        "leader",
        F.col("leader_votes").cast("bigint").alias("leader_votes"),
        "runner_up",
        F.col("runner_up_votes").cast("bigint").alias("runner_up_votes"),
        (F.col("leader_votes") - F.coalesce("runner_up_votes", F.lit(0))).cast("bigint").alias("margin"),
        F.coalesce(F.col("leader_votes") == F.col("runner_up_votes"), F.lit(False)).alias("tied"),
    )


def find_double_votes(vote_log: DataFrame) -> DataFrame:
    """Voters with more than one distinct vote, with candidates, time span and replayed rows."""
    copies = vote_log.groupBy("voter_id", "candidate_id", "voting_time").agg(F.count(F.lit(1)).alias("_rows"))
    per = copies.groupBy("voter_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("candidate_id").alias("candidates"),
        F.min("voting_time").alias("first_vote"),
        F.max("voting_time").alias("last_vote"),
        F.sum("_rows").alias("_rows"),
    )
    return per.where(F.col("votes") > 1).select(
        "voter_id",
        "votes",
        "candidates",
        "first_vote",
        "last_vote",
        (F.col("_rows") - F.col("votes")).cast("bigint").alias("replayed_rows"),
    )


def find_orphan_votes(vote_log: DataFrame, register: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct votes whose voter is not registered or whose candidate is unknown."""
    copies = vote_log.groupBy("voter_id", "candidate_id", "voting_time").agg(F.count(F.lit(1)).alias("copies"))
    voters = register.select(F.col("id").alias("voter_id")).distinct().withColumn("_registered", F.lit(True))
    cands = roster.select(F.col("id").alias("candidate_id")).distinct().withColumn("_known", F.lit(True))
    flagged = copies.join(voters, "voter_id", "left").join(cands, "candidate_id", "left")
    out = flagged.select(
        "voter_id",
        "candidate_id",
        "voting_time",
        F.col("_registered").isNull().alias("unknown_voter"),
        F.col("_known").isNull().alias("unknown_candidate"),
        "copies",
    )
    return out.where(F.col("unknown_voter") | F.col("unknown_candidate"))


def inconsistent_loads(vote_log: DataFrame) -> DataFrame:
    """Voting times whose rows name more than one candidate (one load should name one)."""
    per = vote_log.groupBy("voting_time").agg(
        F.countDistinct("candidate_id").alias("candidates"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("candidate_id")).alias("candidate_ids"),
    )
    return per.where(F.col("candidates") > 1)


def vote_cube_counts(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    """Votes over every grouping set of (gender, band, candidate_id).

    `level` has bit 1 for rolled-up gender, 2 for band and 4 for candidate.
    """
    per = votes_with_profile(vote_log, register)
    cube = per.cube("gender", "band", "candidate_id").agg(
        F.sum("votes").alias("votes"),
        (F.grouping("gender") + 2 * F.grouping("band") + 4 * F.grouping("candidate_id")).cast("int").alias("level"),
    )
    return cube.select("gender", "band", "candidate_id", "level", F.col("votes").cast("bigint").alias("votes"))


def geo_rollup(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    """Votes and voters rolled up city, state, country, total (levels 0 to 3).

    A voter has one place, so voters are counted per city and only those counts are rolled up.
    """
    per = votes_with_profile(vote_log, register).select(
        "voter_id",
        "votes",
        F.col("geo_country").alias("country"),
        F.col("geo_state").alias("state"),
        F.col("geo_city").alias("city"),
    )
    voters = per.groupBy("voter_id", "country", "state", "city").agg(F.sum("votes").alias("votes"))
    cities = voters.groupBy("country", "state", "city").agg(F.sum("votes").alias("votes"), F.count("voter_id").alias("voters"))
    rolled = cities.rollup("country", "state", "city").agg(
        (F.grouping("city") + F.grouping("state") + F.grouping("country")).cast("int").alias("level"),
        F.sum("votes").cast("bigint").alias("votes"),
        F.sum("voters").alias("voters"),
    )
    return rolled.select("country", "state", "city", "level", "votes", "voters")


def top_cities(vote_log: DataFrame, register: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with most votes per candidate (registered voters with a city only)."""
    per = (
        votes_with_profile(vote_log, register)
        .where(F.col("city").isNotNull())
        .groupBy("candidate_id", "city")
        .agg(F.sum("votes").cast("bigint").alias("votes"))
    )
    ranked = per.withColumn(
        "rank", F.row_number().over(Window.partitionBy("candidate_id").orderBy(F.desc("votes"), F.asc("city")))
    )
    return ranked.where(F.col("rank") <= k).select("candidate_id", F.col("rank").cast("int").alias("rank"), "city", "votes")


def scorecards(roster: DataFrame, vote_log: DataFrame) -> DataFrame:
    """One card per roster id: profile, picture, vote totals and rank among roster candidates."""
    row = F.struct(*[F.col(c).cast("string").alias(c) for c in roster.columns])
    pick = roster.groupBy("id").agg(F.min(F.struct(row.alias("_key"), F.struct(*roster.columns).alias("_row"))).alias("_m"))
    profile = pick.select(
        "id",
        F.col("_m._row.full_name").alias("full_name"),
        F.col("_m._row.age").alias("age"),
        F.col("_m._row.state").alias("state"),
        F.col("_m._row.picture_url").alias("picture_url"),
    )
    totals = distinct_votes(vote_log).groupBy(F.col("candidate_id").alias("id")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("voting_time").alias("first_vote"), F.max("voting_time").alias("last_vote")
    )
    cards = profile.join(totals, "id", "left").withColumn("votes", F.coalesce("votes", F.lit(0)).cast("bigint"))
    return cards.select(
        "id",
        "full_name",
        "age",
        "state",
        "picture_url",
        "votes",
        "first_vote",
        "last_vote",
        F.rank().over(Window.orderBy(F.desc("votes"))).cast("int").alias("rank"),
    )


def rolling_share(vote_log: DataFrame, hours: int = 24) -> DataFrame:
    """Share per candidate over windows [end - 24 h, end), stepped hourly.

    Votes are counted per hour first; each hourly count then belongs to the 24 windows
    ending 1 to 24 hours after its hour starts, so the expansion is of hourly counts,
    never of single votes.
    """
    hourly = hourly_votes(vote_log).withColumn("_last_end", log_end(vote_log))
    spread = hourly.select(
        "candidate_id",
        "votes",
        "_last_end",
        F.explode(
            F.sequence(
                F.col("hour") + F.expr("INTERVAL 1 HOUR"),
                F.col("hour") + F.expr(f"INTERVAL {hours} HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("window_end"),
    )
    bounded = spread.where(F.col("window_end") <= F.col("_last_end"))
    per = bounded.groupBy("window_end", "candidate_id").agg(F.sum("votes").cast("bigint").alias("votes"))
    return per.select("window_end", "candidate_id", "votes", _share("votes", Window.partitionBy("window_end")).alias("share"))


def vote_spikes(vote_log: DataFrame, lookback: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours whose vote count exceeds the previous day's hourly mean by more than 3 sd.

    Hours between the first and last hour with votes count 0 when empty.  The hourly
    series has one row per hour of the span, so its ordered window is bounded by the
    span, not by the number of votes.
    """
    per_hour = distinct_votes(vote_log).groupBy(utc_hour(F.col("voting_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    bounds = per_hour.agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    grid = bounds.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    series = grid.join(per_hour, "hour", "left").select("hour", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"))
    prev = Window.orderBy("hour").rowsBetween(-lookback, -1)
    stats = series.select(
        "hour",
        "votes",
        F.row_number().over(Window.orderBy("hour")).alias("_n"),
        F.avg("votes").over(prev).alias("mean"),
        F.stddev_pop("votes").over(prev).alias("sd"),
    )
    flagged = stats.where(
        (F.col("_n") > lookback) & (F.col("votes") > F.col("mean") + sigmas * F.col("sd")) & (F.col("votes") > F.col("mean"))
    )
    return flagged.select(
        "hour",
        "votes",
        "mean",
        "sd",
        F.when(F.col("sd") != 0, (F.col("votes") - F.col("mean")) / F.col("sd")).alias("z"),
    )


def state_turnout(register: DataFrame, vote_log: DataFrame) -> DataFrame:
    """Registered ids per state and the share of them with at least one recorded vote."""
    ids = register.groupBy("id").agg(F.min("state").alias("state"))
    voted = vote_log.select(F.col("voter_id").alias("id")).distinct().withColumn("_voted", F.lit(1))
    per = ids.join(voted, "id", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("registered"), F.count("_voted").alias("voted")
    )
    return per.select("state", "registered", "voted", F.try_divide(F.col("voted").cast("double"), F.col("registered")).alias("turnout"))


def vote_facts(vote_log: DataFrame, register: DataFrame, roster: DataFrame) -> DataFrame:
    """Each distinct vote with its candidate's name and its voter's gender, age, state and city."""
    profiles = voter_profiles(register).select("voter_id", "gender", "age", "state", "city")
    names = roster_names(roster).select("candidate_id", F.col("full_name").alias("candidate_name"))
    facts = distinct_votes(vote_log).join(profiles, "voter_id", "left").join(names, "candidate_id", "left")
    return facts.select("voter_id", "candidate_id", "voting_time", "candidate_name", "gender", "age", "state", "city")


def age_band_association(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    """Chi-square test of independence between age band and candidate over the vote cross-table.

    With row totals R, column totals C and n votes, sum (O - E)^2 / E over all cells
    equals sum O^2 / E over the non-empty cells minus n, so empty cells never need to
    be materialised.
    """
    cells = count_votes_by_age_band(vote_log, register).where(F.col("band").isNotNull())
    with_totals = cells.select(
        "band",
        "candidate_id",
        F.col("votes").cast("double").alias("o"),
        F.sum("votes").over(Window.partitionBy("band")).alias("r"),
        F.sum("votes").over(Window.partitionBy("candidate_id")).alias("c"),
    )
    summary = with_totals.agg(
        F.sum(F.col("o") / F.col("r") * (F.col("o") / F.col("c"))).alias("_s"),
        F.sum("o").alias("n"),
        F.countDistinct("band").alias("r_n"),
        F.countDistinct("candidate_id").alias("c_n"),
    )
    stat = summary.select(
        F.greatest(F.col("n") * F.col("_s") - F.col("n"), F.lit(0.0)).alias("chi_square"),
        ((F.col("r_n") - 1) * (F.col("c_n") - 1)).cast("int").alias("dof"),
        "n",
        F.least("r_n", "c_n").alias("_k"),
    )
    return stat.select(
        "chi_square",
        "dof",
        chi_square_p_value(F.col("chi_square"), F.col("dof")).alias("p_value"),
        F.when(F.col("_k") > 1, F.sqrt(F.col("chi_square") / (F.col("n") * (F.col("_k") - 1)))).alias("cramers_v"),
    )


def momentum(vote_log: DataFrame, hours: int = 24) -> DataFrame:
    """Each candidate's votes in the last `hours` of the log against the `hours` before.

    The log ends at the hour after its latest vote.
    """
    hourly = hourly_votes(vote_log).withColumn("_end", log_end(vote_log))
    age = (F.unix_seconds("_end") - F.unix_seconds("hour")) / 3600
    per = hourly.groupBy("candidate_id").agg(
        F.sum(F.when(age <= hours, F.col("votes")).otherwise(0)).cast("bigint").alias("votes_last"),
        F.sum(F.when((age > hours) & (age <= 2 * hours), F.col("votes")).otherwise(0)).cast("bigint").alias("votes_before"),
    )
    return per.select(
        "candidate_id",
        "votes_last",
        "votes_before",
        (F.col("votes_last") - F.col("votes_before")).alias("change"),
        F.try_divide((F.col("votes_last") - F.col("votes_before")).cast("double"), F.col("votes_before")).alias("growth"),
    )


# Jobs of (spark, folder) over the stored tables.


def votes_per_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Total votes and share per candidate, counting replayed vote rows once."""
    t = tables(spark, folder)
    return count_votes_per_candidate(t.vote_log, t.candidate_roster)


def vote_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Votes and share per candidate within each voter state."""
    t = tables(spark, folder)
    return count_vote_share_by_state(t.vote_log, t.voter_register)


def votes_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per candidate by normalised voter gender."""
    t = tables(spark, folder)
    return count_votes_by_gender(t.vote_log, t.voter_register)


def votes_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per candidate by ten-year age band."""
    t = tables(spark, folder)
    return count_votes_by_age_band(t.vote_log, t.voter_register)


def votes_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per candidate per hour of voting time."""
    return hourly_votes(tables(spark, folder).vote_log)


def cumulative_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Running vote totals per candidate by hour."""
    return cumulative_hourly_votes(tables(spark, folder).vote_log)


def leading_candidate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Winner, runner-up and margin in each state."""
    t = tables(spark, folder)
    return leading_candidates(t.vote_log, t.voter_register)


def double_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Voters with more than one vote."""
    return find_double_votes(tables(spark, folder).vote_log)


def orphan_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Votes for no registered voter or no known candidate."""
    t = tables(spark, folder)
    return find_orphan_votes(t.vote_log, t.voter_register, t.candidate_roster)


def batch_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Voting times whose votes name several candidates."""
    return inconsistent_loads(tables(spark, folder).vote_log)


def vote_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Votes over all combinations of gender, age band and candidate with subtotals."""
    t = tables(spark, folder)
    return vote_cube_counts(t.vote_log, t.voter_register)


def votes_rollup_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Votes rolled up from city to state to country to total."""
    t = tables(spark, folder)
    return geo_rollup(t.vote_log, t.voter_register)


def top_cities_per_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities giving each candidate the most votes."""
    t = tables(spark, folder)
    return top_cities(t.vote_log, t.voter_register)


def candidate_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard card per roster candidate."""
    t = tables(spark, folder)
    return scorecards(t.candidate_roster, t.vote_log)


def rolling_share_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Vote share per candidate over a sliding 24-hour window, stepped hourly."""
    return rolling_share(tables(spark, folder).vote_log)


def vote_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with a vote count far above the previous day's hourly level."""
    return vote_spikes(tables(spark, folder).vote_log)


def turnout_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of registered voters per state who voted."""
    t = tables(spark, folder)
    return state_turnout(t.voter_register, t.vote_log)


def vote_registry_join(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis-ready vote fact table."""
    t = tables(spark, folder)
    return vote_facts(t.vote_log, t.voter_register, t.candidate_roster)


def age_band_candidate_association(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of candidate choice against age band."""
    t = tables(spark, folder)
    return age_band_association(t.vote_log, t.voter_register)


def candidate_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per candidate in the last 24 hours against the 24 hours before, with the change."""
    return momentum(tables(spark, folder).vote_log)
