"""Load audits and data-quality reports over the raw feeds and the listing of the raw folders.

These jobs answer "what arrived, what was read, and what did every cleaning rule remove". They work on the raw rows
(repeated rows included) and on ``ping_files``, the listing of every file found under the raw roots. All are grouped
aggregates with map-side partial aggregation; the only joins are between a large side and a table with one row per
file or folder, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.timeparse import (
    local_cutoff_seconds,
    local_seconds,
    raw_time_format,
    raw_time_to_epoch_seconds,
)
from fleetscope.operators import clean as C
from fleetscope.operators.clean import vehicle_key
from fleetscope.profile import DEFAULT_PROFILE, Profile
from fleetscope.sources.feeds import (
    CORE_COLUMNS,
    FEED_TABLES,
    folder_is_valid,
    raw_reports,
    read_feeds,
    read_table,
    union_feeds,
)
from fleetscope.sources.storage import materialize, run_dir, write_table


def folder_of(path: Column) -> Column:
    """Text between 'date=' and the next '/' of a listed path (NULL when the path has no 'date=')."""
    return F.when(path.contains("date="), F.regexp_extract(path, r"date=([^/]*)", 1))


def _listing(spark: SparkSession, base: str) -> DataFrame:
    files = read_table(spark, base, "ping_files")
    return files.withColumns(
        {"folder": folder_of(F.col("path")), "is_parquet": F.col("path").endswith(".parquet")}
    )


def _files_with_rows(spark: SparkSession, base: str) -> DataFrame:
    """file_id of every file that gave at least one row to either feed."""
    feeds = read_feeds(spark, base)
    ids = [df.select("file_id") for df in feeds.values()]
    out = ids[0]
    for other in ids[1:]:
        out = out.unionByName(other)
    return out.groupBy("file_id").agg(F.lit(True).alias("has_rows"))


def failed_files_report(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listed Parquet files that gave no rows to either feed (empty or unreadable)."""
    files = _listing(spark, path).where(F.col("is_parquet"))
    return files.join(_files_with_rows(spark, path), "file_id", "left_anti").select(
        "file_id", "root", "path", "size_bytes"
    )


def partition_inventory(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per (root, folder): entries, Parquet entries, bytes, upload span and whether the jobs will read it."""
    files = _listing(spark, path)
    return files.groupBy("root", "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("is_parquet")).alias("parquet_files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.min("modified_at").alias("first_upload"),
        F.max("modified_at").alias("last_upload"),
    ).select(
        "root",
        "folder",
        "files",
        "parquet_files",
        "bytes",
        folder_is_valid(F.col("folder"), profile).alias("is_valid"),
        "first_upload",
        "last_upload",
    )


def load_audit(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per folder over all roots: Parquet files listed, loaded and failed, and raw rows read."""
    files = _listing(spark, path).join(_files_with_rows(spark, path), "file_id", "left")
    per_folder = files.groupBy("folder").agg(
        F.count_if(F.col("is_parquet")).alias("files_listed"),
        F.count_if(F.col("is_parquet") & F.coalesce(F.col("has_rows"), F.lit(False))).alias("files_loaded"),
    )
    feeds = read_feeds(spark, path)
    dates = [df.select("date") for df in feeds.values()]
    all_dates = dates[0]
    for other in dates[1:]:
        all_dates = all_dates.unionByName(other)
    rows = all_dates.groupBy("date").agg(F.count(F.lit(1)).alias("rows_read"))
    joined = per_folder.join(rows, per_folder["folder"] == rows["date"], "left")
    return joined.select(
        "folder",
        folder_is_valid(F.col("folder"), profile).alias("is_valid"),
        "files_listed",
        "files_loaded",
        (F.col("files_listed") - F.col("files_loaded")).alias("files_failed"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
    )


def raw_schema_check(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per feed and core column: present or not, and the type it arrives in. Reads schemas only."""
    rows = []
    for name, df in read_feeds(spark, path).items():
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for column in CORE_COLUMNS:
            rows.append((name, column, column in types, types.get(column)))
    return spark.createDataFrame(rows, "source string, column_name string, present boolean, raw_type string")


def _parsed_feeds(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    """Raw rows of both feeds with the time's form, epoch seconds and local seconds (no filter)."""
    frames = []
    for name, df in read_feeds(spark, path).items():
        dtype = df.schema["timestamp"].dataType
        ts = F.col("timestamp")
        frames.append(
            df.select(
                F.lit(name).alias("source"),
                "date",
                raw_time_format(ts, dtype).alias("format"),
                raw_time_to_epoch_seconds(ts, dtype).alias("epoch_s"),
            )
        )
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out.withColumn("local_s", local_seconds(F.col("epoch_s"), profile.offset_seconds))


def timestamp_format_profile(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Raw reports per feed and time form, with how many of them fall before the minimum local date."""
    cutoff = local_cutoff_seconds(profile.min_date)
    return (
        _parsed_feeds(spark, path, profile)
        .groupBy("source", "format")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col("local_s") < cutoff, F.lit(False))).alias("pre_2021"),
        )
    )


def late_arrival_report(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows per feed by days between a report's own UTC date and the folder it landed in."""
    cutoff_utc = local_cutoff_seconds(profile.min_date) - profile.offset_seconds
    parsed = _parsed_feeds(spark, path, profile).where(
        folder_is_valid(F.col("date"), profile) & (F.col("epoch_s") >= cutoff_utc)
    )
    utc_day = F.floor(F.col("epoch_s") / 86400)
    lag = (F.unix_date(F.to_date(F.col("date"))) - utc_day).cast("int")
    return parsed.groupBy("source", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def _loaded(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    """Rows of valid folders with local time, not filtered further."""
    raw = C.with_local_time(raw_reports(spark, path), profile)
    return raw.where(folder_is_valid(F.col("date"), profile))


def time_range(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Earliest and latest local report time and the number of loaded rows, before cleaning."""
    return _loaded(spark, path, profile).agg(
        F.min("timestamp").alias("earliest_timestamp"),
        F.max("timestamp").alias("latest_timestamp"),
        F.count(F.lit(1)).alias("total_records"),
    )


def date_distribution(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Loaded rows per local date before cleaning; rows without a time form the NULL date."""
    loaded = _loaded(spark, path, profile)
    return loaded.groupBy(F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("count"))


def earliest_dates(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, n: int = 20
) -> DataFrame:
    """The first ``n`` dates of the loaded-row distribution, NULL date first."""
    return date_distribution(spark, path, profile).orderBy(F.col("date").asc_nulls_first()).limit(n)


def stage_row_counts(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows left after each cleaning stage, every stage applied on top of the earlier ones."""
    raw = C.with_local_time(raw_reports(spark, path), profile)
    rules = C.rule_columns(profile)
    vf = rules["valid_folder"]
    vt = vf & rules["valid_time"]
    gf = vt & rules["gps_fix"]
    ic = gf & rules["in_country"]
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(vf).alias("valid_folder"),
        F.count_if(vt).alias("valid_time"),
        F.count_if(gf).alias("gps_fix"),
        F.count_if(ic).alias("in_country"),
    )
    keys = (
        raw.where(ic)
        .groupBy(vehicle_key(F.col("vehicle_id")).alias("_v"), "timestamp", "lat", "lon")
        .agg(F.max(rules["in_metro"]).alias("in_metro"))
        .agg(F.count(F.lit(1)).alias("deduplicated"), F.count_if(F.col("in_metro")).alias("in_metro"))
    )
    one = F.lit(1).alias("_one")
    both = counts.select(one, "*").join(keys.select(one, "*"), "_one")
    pairs = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(C.STAGES))
    return both.selectExpr(f"stack({len(C.STAGES)}, {pairs}) AS (step, stage, rows)").select(
        F.col("step").cast("int"), "stage", F.col("rows").cast("bigint")
    )


def duplicate_report(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per local date of the rows that reach deduplication: rows, distinct ping keys, surplus and exact copies."""
    rows = C.filtered_reports(raw_reports(spark, path), profile).withColumn(
        "date_only", F.to_date("timestamp")
    )
    v = vehicle_key(F.col("vehicle_id")).alias("_v")
    identical = rows.groupBy(
        "date_only", v, "timestamp", "lat", "lon", "speed", "heading", "for_hire_light", "engine_acc", "gpsvalid"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_key = identical.groupBy("date_only", "_v", "timestamp", "lat", "lon").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies")
    )
    return per_key.groupBy("date_only").agg(
        F.sum("n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        F.sum("copies").cast("bigint").alias("exact_copies"),
    )


QUARANTINE_COLUMNS = ("source", "file_id", "date", "vehicle_id", "timestamp_text", "lat", "lon", "reason")


def quarantine_frame(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every raw row that is not a metro ping, with the first cleaning rule it failed.

    Rows that fail one of the first four rules get their reason where they are read. Only the others are laid out by
    (vehicle, slice) to find the copies among them.
    """
    judged = C.with_local_time(raw, profile).withColumns(C.rule_columns(profile))
    failed = (
        F.when(~F.col("valid_folder"), "bad_folder")
        .when(~F.col("valid_time"), "bad_time")
        .when(~F.col("gps_fix"), "no_fix")
        .when(~F.col("in_country"), "outside_country")
    )
    ranked = C.with_duplicate_rank(C.with_layout(C.filtered_reports(raw, profile), profile, counted=raw))
    outside = ~C.rule_columns(profile)["in_metro"]
    surplus = F.when(F.col("_dup_rank") > 1, "duplicate").when(outside, "outside_metro")
    found = [rows.withColumn("reason", reason).select(*QUARANTINE_COLUMNS) for rows, reason in ((judged, failed), (ranked, surplus))]
    return found[0].union(found[1]).where(F.col("reason").isNotNull())


def quarantine_bad_pings(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the clean table and, next to it, the quarantine table; return the quarantine table read back."""
    raw = raw_reports(spark, path)
    folder = run_dir(spark, "cleaning")
    write_table(C.clean_pings(raw, profile), f"{folder}/clean")
    write_table(quarantine_frame(raw, profile), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def _sample_columns(reports: DataFrame, profile: Profile) -> DataFrame:
    raw = C.with_local_time(reports, profile)
    return raw.where(folder_is_valid(F.col("date"), profile)).select(
        "source", "vehicle_id", "timestamp", "lat", "lon", "speed", "heading", "for_hire_light", "engine_acc",
        "gpsvalid", "date",
    )


def _sample_input(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    return _sample_columns(raw_reports(spark, path), profile)


def sample_pings(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, fraction: float = 0.10, seed: int = 42
) -> DataFrame:
    """Seeded Bernoulli sample of raw rows of valid folders, each copy of a repeated row decided on its own.

    A row's chance is a hash of its feed, file and position in the file, so the sample does not depend on how Spark
    splits the files.
    """
    position = F.concat_ws("#", "_metadata.file_name", "_metadata.row_index")
    placed = {name: df.withColumn("file_path", position) for name, df in read_feeds(spark, path).items()}
    draw = F.pmod(F.xxhash64(F.lit(seed), "source", "file_path"), F.lit(1 << 32))
    return _sample_columns(union_feeds(placed).where(draw < int(fraction * (1 << 32))), profile)


def vehicle_chosen(vehicle_id: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of vehicle ids, decided by the id and the seed alone."""
    h = F.pmod(F.xxhash64(F.lit(seed), vehicle_key(vehicle_id)), F.lit(1 << 32))
    return h < F.lit(int(fraction * (1 << 32)))


def sample_vehicles(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, fraction: float = 0.10, seed: int = 42
) -> DataFrame:
    """Whole histories of a seeded ~``fraction`` of vehicles; no shuffle, independent of row order."""
    rows = _sample_input(spark, path, profile)
    return rows.where(vehicle_chosen(F.col("vehicle_id"), fraction, seed))


def device_health_daily(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per feed, device and folder day: raw reports lacking a fix, at (0, 0), with broken times or bad values."""
    cutoff = local_cutoff_seconds(profile.min_date)
    frames = []
    for name, df in read_feeds(spark, path).items():
        fields = set(df.columns)
        if "gpsvalid" in fields:
            no_fix = F.coalesce(F.col("gpsvalid") != 1, F.lit(True))
        elif "satellites" in fields:
            no_fix = F.coalesce(F.col("satellites") < 3, F.lit(True))
        else:
            no_fix = F.lit(True)
        dtype = df.schema["timestamp"].dataType
        local = local_seconds(raw_time_to_epoch_seconds(F.col("timestamp"), dtype), profile.offset_seconds)
        speed = F.col("speed").cast("double")
        heading = F.col("heading")
        frames.append(
            df.select(
                F.lit(name).alias("source"),
                F.col("vehicle_id").cast("string").alias("vehicle_id"),
                "date",
                no_fix.alias("no_fix"),
                F.coalesce((F.col("lat") == 0) & (F.col("lon") == 0), F.lit(False)).alias("zero_position"),
                F.coalesce(local < cutoff, F.lit(True)).alias("bad_time"),
                F.coalesce(F.isnan(speed) | (speed < 0) | (speed > profile.speed_max_kmh), F.lit(True)).alias(
                    "bad_speed"
                ),
                F.coalesce((heading < 0) | (heading > 359), F.lit(True)).alias("bad_heading"),
            )
        )
    rows = frames[0]
    for other in frames[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy("source", "vehicle_id", "date").agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(c).alias(c) for c in ("no_fix", "zero_position", "bad_time", "bad_speed", "bad_heading")],
    )


def firmware_quality_report(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Second-feed reports per firmware version: fix quality, precision, clock faults and diagnostic dumps."""
    cutoff = local_cutoff_seconds(profile.min_date)
    fw2 = read_table(spark, path, "pings_fw2")
    dtype = fw2.schema["timestamp"].dataType
    local = local_seconds(raw_time_to_epoch_seconds(F.col("timestamp"), dtype), profile.offset_seconds)
    status = F.col("status_text")
    return fw2.groupBy("fw_version").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.coalesce(F.col("satellites") < 3, F.lit(True))).alias("no_fix"),
        F.avg("hdop").alias("avg_hdop"),
        F.count_if(F.coalesce(local < cutoff, F.lit(True))).alias("bad_time"),
        F.count_if(F.coalesce(status.contains("="), F.lit(False))).alias("diag_dumps"),
        F.count_if(F.coalesce(status == "", F.lit(True))).alias("empty_status"),
        F.count_distinct(vehicle_key(F.col("vehicle_id"))).alias("vehicles"),
    )


def dual_feed_overlap(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Vehicles with cleaned rows in both feeds: distinct keys per feed, keys in both, and the switch-over times."""
    rows = C.filtered_reports(raw_reports(spark, path), profile)
    first_feed, second_feed = FEED_TABLES
    keys = rows.groupBy(
        vehicle_key(F.col("vehicle_id")).alias("_v"), "vehicle_id", "timestamp", "lat", "lon"
    ).agg(
        F.max(F.col("source") == first_feed).alias("in_first"),
        F.max(F.col("source") == second_feed).alias("in_second"),
    )
    per_vehicle = keys.groupBy("_v", "vehicle_id").agg(
        F.count_if(F.col("in_first")).alias("keys_pings"),
        F.count_if(F.col("in_second")).alias("keys_fw2"),
        F.count_if(F.col("in_first") & F.col("in_second")).alias("shared_keys"),
        F.min(F.when(F.col("in_second"), F.col("timestamp"))).alias("first_fw2"),
        F.max(F.when(F.col("in_first"), F.col("timestamp"))).alias("last_pings"),
    )
    return per_vehicle.where((F.col("keys_pings") > 0) & (F.col("keys_fw2") > 0)).drop("_v")


@dataclass
class MergedPings:
    """A stored clean table kept current by merging folders into it.

    Each merge writes the local dates it touches, whole, to a new version folder and leaves earlier files as they are.
    ``current`` names the version that holds a date's present rows: the latest complete one with that date, which is how
    :meth:`open` finds them again.
    """

    spark: SparkSession
    root: str
    current: dict[dt.date, int] = field(default_factory=dict)
    versions: int = 0

    schema = (
        "vehicle_id string, timestamp timestamp_ntz, lat double, lon double, speed double, heading int, "
        "for_hire_light int, engine_acc int, gpsvalid int, folder string, change string, version int, date_only date"
    )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> MergedPings:
        """The table stored at ``root``, by this session or another; merges that were cut short are passed over."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

        def found(inner: str) -> list[list[str]]:
            return [status.getPath().toString().split("/") for status in fs.globStatus(path(f"{root}/{inner}")) or []]

        complete = {int(parts[-2].split("=")[1]) for parts in found("version=*/_SUCCESS")}
        days = sorted((int(parts[-2].split("=")[1]), dt.date.fromisoformat(parts[-1].split("=")[1])) for parts in found("version=*/date_only=*"))
        current = {day: version for version, day in days if version in complete}
        started = [int(parts[-1].split("=")[1]) for parts in found("version=*")]
        return cls(spark, root, current, max(started, default=-1) + 1)

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The present rows of ``dates``, or of all."""
        wanted = self.current if dates is None else [d for d in dates if d in self.current]
        paths = [f"{self.root}/version={self.current[d]}/date_only={d}" for d in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)

    def merge(self, batch: DataFrame, folder: str, dates: list[dt.date]) -> None:
        """Merge a folder's clean rows, which lie on ``dates``: of each ping key the row first in survivor order stays.

        ``change`` tells what the merge did for a key of the batch: new, replaced or kept.
        """
        columns = [*C.CLEAN_COLUMNS, "date_only"]
        stored = self.read(dates).select(*columns, F.lit(False).alias("_new"))
        rows = stored.unionByName(batch.select(*columns, F.lit(True).alias("_new")))
        key = Window.partitionBy(*C.PING_KEY)
        order = [F.col(c).asc_nulls_last() for c in C.SURVIVOR_ORDER]
        ranked = rows.withColumns({
            "_rank": F.row_number().over(key.orderBy(*order, "_new")),
            "_sent": F.max("_new").over(key),
            "_known": ~F.min("_new").over(key),
        })
        change = F.when(F.col("_sent"), F.when(~F.col("_known"), "new").when(F.col("_new"), "replaced").otherwise("kept"))
        merged = ranked.where("_rank = 1").select(*columns, F.lit(folder).alias("folder"), change.alias("change"))
        write_table(merged, f"{self.root}/version={self.versions}", ("date_only",))
        self.current |= dict.fromkeys(dates, self.versions)
        self.versions += 1

    def report(self) -> DataFrame:
        """Per merge: the folder, its clean rows, keys that were new, and stored rows that it replaced."""
        if not self.versions:
            rows = self.read()
        else:
            rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(self.root)
        return rows.groupBy("version", "folder").agg(
            F.count("change").alias("rows_in"),
            F.count_if(F.col("change") == "new").alias("new_keys"),
            F.count_if(F.col("change") == "replaced").alias("replaced"),
        ).drop("version")


def folder_batches(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean rows of each valid folder, deduplicated within it, with their local date and ``folder``.

    The folder's name gets a prefix, so that it stays text as the name of a partition.
    """
    laid = C.with_layout(C.filtered_reports(raw, profile), profile, counted=raw)
    own = C.with_duplicate_rank(laid, "date").where(F.col("_dup_rank") == 1)
    return C.with_local_date(own).select(*C.CLEAN_COLUMNS, "date_only", F.concat(F.lit("day-"), "date").alias("folder"))


def merge_folders(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> MergedPings:
    """Merge every valid folder, in name order, into a new stored clean table."""
    spark = raw.sparkSession
    batches = materialize(spark, folder_batches(raw, profile), "folder-batches", ("folder",))
    touched = batches.groupBy("folder").agg(F.sort_array(F.collect_set("date_only")).alias("dates")).orderBy("folder").collect()
    table = MergedPings(spark, run_dir(spark, "merged-pings"))
    for row in touched:
        table.merge(batches.where(F.col("folder") == row["folder"]), row["folder"].removeprefix("day-"), row["dates"])
    return table


def folder_merge_report(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """What merging each valid folder, in name order, into the clean table did: rows in, new keys, replaced rows."""
    return merge_folders(raw, profile).report()


def upsert_late_pings(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Merge the folders into a stored clean table, which stays; returns what each merge did."""
    return folder_merge_report(raw_reports(spark, path), profile)
