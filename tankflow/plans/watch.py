"""Jobs that watch the tanks: thin days, missed deliveries and slow losses.

The ``*_SQL`` constants state results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.operators.catalog import matchable_roles
from tankflow.operators.cycles import filled_series
from tankflow.operators.grid import RunFrame, fill_grid, latest_sample_sql
from tankflow.operators.readings import interpolated_readings
from tankflow.plans import runs as R
from tankflow.plans.jobs_sql import COMBINED_PUMP_STATE_SQL, INTERPOLATED_READINGS_SQL, ROLES_CTE, TYPED_SAMPLES_CTE
from tankflow.session import use_utc
from tankflow.settings import DEFAULT_SETTINGS, ReportSettings
from tankflow.sources.tables import Tables


def held_slots(role_samples: DataFrame, frame: RunFrame) -> DataFrame:
    """Per tank, run and grid slot, whether level and pump have a held value.

    ``level_new`` tells whether the level tag has a sample since the slot before.
    """
    level, pump = (latest_sample_sql(f"signal = '{signal}'") for signal in ("level", "pump"))
    slotted = frame.assign(role_samples).groupBy("tank", "run", "slot").agg(
        F.expr(f"max({level}) AS level"), F.expr(f"max({pump}) AS pump")
    )
    grid = fill_grid(
        slotted.selectExpr("*", "level IS NOT NULL AS level_new"), ["tank", "run"], frame,
        hold=["level", "pump"], carry=["level_new"],
    )
    has = "coalesce({0}.quality <> 0 AND {0}.value IS NOT NULL, false) AS has_{0}"
    return grid.selectExpr(
        "tank", "run", "slot", has.format("level"), has.format("pump"), "coalesce(level_new, false) AS level_new"
    )


def longest_gaps(slots: DataFrame, keys: list[str], present: dict[str, str]) -> DataFrame:
    """Per ``keys`` and named condition, the longest stretch of slots that lack it.

    Each name gives a struct ``(slots, start)``, the earliest stretch if tied.
    Slots count up from 0 without gaps.
    """
    past = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    lengths = slots.selectExpr(
        *keys, "slot", *[f"slot - coalesce(max(IF({test}, slot, NULL)) {past}, -1) AS {name}" for name, test in present.items()]
    )
    best = "max(struct({0} AS slots, {0} - slot - 1 AS start))"
    longest = lengths.groupBy(*keys).agg(*[F.expr(f"{best.format(name)} AS {name}") for name in present])
    return longest.selectExpr(*keys, *[f"struct({n}.slots, -{n}.start AS start) AS {n}" for n in present])


def tank_day_gaps(
    spark: SparkSession, root: str, min_gap: float = 60.0, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per listed tank and day, the longest stretch of the grid without a held level or pump value.

    A day is thin if that stretch, or the longest silence of the level tag, lasts
    over ``min_gap`` minutes.  A held value hides such silence from the readings.
    """
    use_utc(spark)
    tables, frame = Tables.load(spark, root), RunFrame.daily_runs(settings)
    roles = matchable_roles(tables.catalog).where("signal IN ('level', 'pump')")
    roles = roles.join(tables.config.select("tank"), "tank", "left_semi")
    slots = held_slots(R.role_samples(tables, frame, roles), frame)
    gaps = longest_gaps(slots, ["tank", "run"], {
        "gap": "has_level AND has_pump", "level_gap": "has_level", "pump_gap": "has_pump", "silence": "level_new",
    }).withColumnRenamed("run", "day")

    days = F.explode(F.sequence(F.lit(settings.span_start.date()), F.lit(settings.span_end.date())))
    listed = tables.config.select("tank", days.alias("day"))
    whole, step = frame.last_slot + 1, settings.interval_s
    count = {name: f"CAST(coalesce({name}.slots, {whole}) AS INT)" for name in ("gap", "level_gap", "pump_gap", "silence")}
    start = f"CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, 0, coalesce(gap.start, 0) * {step})"
    return listed.join(gaps, ["tank", "day"], "left").selectExpr(
        "tank", "day", f"{count['gap']} AS gap_slots", f"CASE WHEN {count['gap']} > 0 THEN {start} END AS gap_start",
        f"{count['level_gap']} AS level_gap_slots", f"{count['pump_gap']} AS pump_gap_slots",
        f"{count['silence']} AS level_silent_slots",
        f"greatest({count['gap']}, {count['silence']}) * {step} > {min_gap * 60} AS is_thin",
    )


TANK_DAY_GAPS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-25', DATE '2026-03-03', INTERVAL 1 DAY)) AS DATE) AS day),
slots AS (
  SELECT c.tank, d.day, CAST(d.day AS TIMESTAMP) + to_seconds(120 * k) AS g, k
  FROM tank_config c, days d, generate_series(0, 719) AS s(k)
),
signals AS (
  SELECT r.tank, r.signal, CAST(d.ts AS DATE) AS day, d.ts, d.value, d.quality
  FROM dedup d JOIN usable_roles r USING (tag) WHERE r.signal IN ('level', 'pump')
),
held AS (
  SELECT s.tank, s.day, s.g, s.k,
    coalesce(l.quality <> 0 AND l.value IS NOT NULL, false) AS has_level,
    coalesce(p.quality <> 0 AND p.value IS NOT NULL, false) AS has_pump,
    coalesce(l.ts > s.g - INTERVAL 120 SECOND, false) AS level_new
  FROM slots s
  ASOF LEFT JOIN (SELECT * FROM signals WHERE signal = 'level') l ON s.tank = l.tank AND s.day = l.day AND s.g >= l.ts
  ASOF LEFT JOIN (SELECT * FROM signals WHERE signal = 'pump') p ON s.tank = p.tank AND s.day = p.day AND s.g >= p.ts
),
marked AS (
  SELECT tank, day, g, k, unnest(['gap', 'level', 'pump', 'silence']) AS kind,
    unnest([has_level AND has_pump, has_level, has_pump, level_new]) AS present
  FROM held
),
islands AS (
  SELECT *, k - row_number() OVER (PARTITION BY tank, day, kind ORDER BY k) AS island FROM marked WHERE NOT present
),
stretches AS (SELECT tank, day, kind, island, count(*) AS n, min(g) AS g FROM islands GROUP BY ALL),
longest AS (
  SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY tank, day, kind ORDER BY n DESC, g) = 1
),
wide AS (
  SELECT c.tank, d.day, CAST(coalesce(max(n) FILTER (kind = 'gap'), 0) AS INTEGER) AS gap_slots,
    max(g) FILTER (kind = 'gap') AS gap_start,
    CAST(coalesce(max(n) FILTER (kind = 'level'), 0) AS INTEGER) AS level_gap_slots,
    CAST(coalesce(max(n) FILTER (kind = 'pump'), 0) AS INTEGER) AS pump_gap_slots,
    CAST(coalesce(max(n) FILTER (kind = 'silence'), 0) AS INTEGER) AS level_silent_slots
  FROM tank_config c CROSS JOIN days d LEFT JOIN longest l ON l.tank = c.tank AND l.day = d.day GROUP BY ALL
)
SELECT *, greatest(gap_slots, level_silent_slots) * 2 > 60 AS is_thin FROM wide
"""


# ---------------------------------------------------------------- missed deliveries


def best_split(y: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments, and their end, that give the least penalised squared error.

    Each segment costs ``penalty`` plus the squared residuals of its least-squares
    line.  A start is given up once the best split up to some row beats it there,
    since more rows never lower the residuals of the rows before them.
    """
    count = len(y)
    x = np.arange(count) - (count - 1) / 2
    y = y - y.mean() if count else y
    sums = np.zeros((count + 1, 5))
    np.cumsum(np.stack([x, y, x * x, x * y, y * y], 1), axis=0, out=sums[1:])
    best, origin = np.zeros(count + 1), np.zeros(count + 1, int)
    starts = np.array([0])
    for end in range(1, count + 1):
        size = end - starts
        sx, sy, sxx, sxy, syy = (sums[end] - sums[starts]).T
        spread = sxx - sx * sx / size
        slope = np.divide(sxy - sx * sy / size, spread, out=np.zeros(len(size)), where=size > 1)
        total = best[starts] + np.maximum(syy - sy * sy / size - slope * (sxy - sx * sy / size), 0)
        pick = int(total.argmin())
        best[end], origin[end] = total[pick] + penalty, starts[pick]
        starts = np.append(starts[total < best[end]], end)
    cuts = [count]
    while cuts[-1] > 0:
        cuts.append(int(origin[cuts[-1]]))
    return cuts[::-1]


def rising_segments(run: pa.Table, penalty: float, min_rise: float) -> pa.Table:
    """The segments of one tank-day that rise by min_rise or more within their line."""
    run = run.sort_by("pos").filter(pc.is_valid(pc.field("level")))
    level, kilos = (run.column(c).to_numpy() for c in ("level", "kilos"))
    place, on = run.column("pos").to_numpy(), pc.fill_null(pc.equal(run.column("pump"), 1), False).to_numpy()
    rows, cuts = [], best_split(level, penalty)
    for a, b in zip(cuts, cuts[1:]):
        if b - a < 2:
            continue
        x, y = place[a:b] - place[a:b].mean(), level[a:b]
        rise = float((x * y).sum() / (x * x).sum() * (place[b - 1] - place[a]))
        if rise >= min_rise:
            mass = float(kilos[b - 1] - kilos[a]) / 1000
            rows.append((a, b - 1, rise, None if np.isnan(mass) else mass, float(on[a:b].mean())))
    first, last, rise, mass, share = ([row[k] for row in rows] for k in range(5))
    ts, kind = run.column("ts"), pa.float64()
    return pa.table({
        "tank": run.column("tank").take(pa.array(first, pa.int64())),
        "first_ts": ts.take(pa.array(first, pa.int64())), "last_ts": ts.take(pa.array(last, pa.int64())),
        "rise": pa.array(rise, kind), "mass_t": pa.array(mass, kind), "pump_on_share": pa.array(share, kind),
    })


def level_change_points(
    spark: SparkSession, root: str, penalty: float = 100.0, min_rise: float = 5.0,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Times when a tank's level climbs steadily; ``is_unrecorded`` if no unload pump reads on for most of it.

    Each tank-day's filled level is cut into straight segments.  One that rises by
    ``min_rise`` percent or more and lasts longer than the report's shortest phase
    is a delivery, whatever the pump signal says.
    """
    use_utc(spark)
    series = filled_series(R.lab_runs(Tables.load(spark, root), settings, daily=True)).where("NOT bad_run")

    def cut(run: pa.Table) -> pa.Table:
        return rising_segments(run, penalty, min_rise)

    found = series.select("tank", "run", "pos", "ts", "level", "kilos", "pump").groupBy("tank", "run").applyInArrow(
        cut, "tank string, first_ts timestamp_ntz, last_ts timestamp_ntz, rise double, mass_t double, pump_on_share double"
    )
    long_enough = f"timestampdiff(SECOND, first_ts, last_ts) > {settings.min_minutes * 60}"
    return found.where(long_enough).selectExpr("*", "pump_on_share < 0.5 AS is_unrecorded")


# ---------------------------------------------------------------- slow losses


def median_slope_sql(values: str, per_hour: int) -> str:
    """Median, per hour, of the slopes between all pairs of evenly spaced values.

    The number of pairs must be odd.  A null value makes it null.
    """
    slopes = (
        f"flatten(transform(sequence(1, size({values}) - 1), i -> transform(slice({values}, 1, i), "
        f"(x, k) -> (get({values}, i) - x) / ((i - k) / {per_hour}D))))"
    )
    pairs = per_hour * (per_hour - 1) // 2
    return f"IF(exists({values}, x -> x IS NULL), NULL, get(array_sort({slopes}), {pairs // 2}))"


def slow_loss_rates(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per tank-day, how fast the level falls in its quietest hour with all pumps off.

    A tank whose ``floor_loss``, the smallest such loss of all its days, stays above 0
    never stands still.  The slope of an hour is the median over all pairs of its
    readings, so a few wild ones hardly move it.
    """
    use_utc(spark)
    tables = Tables.load(spark, root)
    frame = R.sized(RunFrame.one_run(settings), tables)
    per_hour = 3600 // settings.interval_s
    roles = matchable_roles(tables.catalog).where("signal IN ('level', 'kilos')")
    roles = roles.join(tables.config.select("tank"), "tank", "left_semi")
    levels = interpolated_readings(R.role_samples(tables, frame, roles), frame).where("level IS NOT NULL")
    pumps = filled_series(R.lab_runs(tables, settings, daily=True, only_eligible=False)).where("pump = 0")
    reading = "struct(ts, level, kilos) AS reading"
    both = levels.selectExpr("tank", "ts", reading).unionByName(
        pumps.selectExpr("tank", "ts", "CAST(NULL AS STRUCT<ts: TIMESTAMP_NTZ, level: DOUBLE, kilos: DOUBLE>) AS reading")
    )
    hours = both.groupBy("tank", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.array_sort(F.collect_list("reading")).alias("readings"), F.expr("count_if(reading IS NULL) AS quiet")
    ).where(f"quiet = {per_hour} AND size(readings) = {per_hour}")
    sloped = hours.selectExpr("tank", "hour", "readings.level AS levels", "readings.kilos AS kilos").selectExpr(
        "tank", "hour", f"0 - {median_slope_sql('levels', per_hour)} AS loss", "kilos"
    )
    days = sloped.groupBy("tank", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.expr("min_by(struct(hour, loss, kilos), struct(abs(loss), hour)) AS q")
    )
    return days.selectExpr(
        "tank", "day", "hours", "q.hour AS quiet_hour", "q.loss AS loss_per_hour",
        f"0 - {median_slope_sql('q.kilos', per_hour)} AS loss_kg_per_hour",
        "min_by(q.loss, struct(abs(q.loss), day)) OVER (PARTITION BY tank) AS floor_loss",
    )


SLOW_LOSS_RATES_SQL = f"""
WITH levels AS (SELECT tank, ts, level, kilos FROM ({INTERPOLATED_READINGS_SQL}) WHERE level IS NOT NULL),
pumps AS (SELECT tank, ts FROM ({COMBINED_PUMP_STATE_SQL}) WHERE pump = 0),
quiet AS (
  SELECT *, date_trunc('hour', ts) AS hour, count(*) OVER (PARTITION BY tank, date_trunc('hour', ts)) AS n,
    count(kilos) OVER (PARTITION BY tank, date_trunc('hour', ts)) AS n_kilos
  FROM levels SEMI JOIN pumps USING (tank, ts)
),
slopes AS (
  SELECT a.tank, a.hour, median((b.level - a.level) / ((epoch(b.ts) - epoch(a.ts)) / 3600)) AS slope,
    CASE WHEN any_value(a.n_kilos) = 30 THEN median((b.kilos - a.kilos) / ((epoch(b.ts) - epoch(a.ts)) / 3600)) END AS kg
  FROM quiet a JOIN quiet b ON a.tank = b.tank AND a.hour = b.hour AND a.ts < b.ts WHERE a.n = 30 GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(hour AS DATE) AS day, count(*) OVER w AS hours,
    row_number() OVER (PARTITION BY tank, CAST(hour AS DATE) ORDER BY abs(slope), hour) AS place
  FROM slopes WINDOW w AS (PARTITION BY tank, CAST(hour AS DATE))
)
SELECT tank, day, hours, hour AS quiet_hour, 0 - slope AS loss_per_hour, 0 - kg AS loss_kg_per_hour,
  first_value(0 - slope) OVER (PARTITION BY tank ORDER BY abs(slope), day) AS floor_loss
FROM ranked WHERE place = 1
"""
