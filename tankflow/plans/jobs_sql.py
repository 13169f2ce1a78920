"""DuckDB SQL that states what the jobs return, for tests.

Each constant is named for what it computes and runs over the five tables
registered as views under their own names (``tag_samples``, ``tag_payloads``,
``tank_catalog``, ``tank_config``, ``tank_factors``).  The SQL follows the
job definitions directly (as-of joins for grids, window functions for fills),
so it is an independent statement of the results, not a copy of the Spark
plans.  Defaults match the jobs: window 2026-02-25 00:00:00 to 2026-03-03
23:59:59, 120-second grid, run date 2026-03-02.
"""

from __future__ import annotations

SPAN_START = "TIMESTAMP '2026-02-25 00:00:00'"
SPAN_END = "TIMESTAMP '2026-03-03 23:59:59'"

# ---------------------------------------------------------------- building blocks

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z"

TYPED_SAMPLES_CTE = f"""
distinct_samples AS (
  SELECT DISTINCT seq, tag, time_stamp, value, quality, received_at FROM tag_samples
),
stripped AS (
  SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS body FROM distinct_samples
),
typed AS (
  SELECT
    seq, tag,
    CASE WHEN regexp_full_match(time_stamp, '{_TIME}')
         THEN try_strptime(substr(time_stamp, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(body, '{_NUMBER}') AND isfinite(TRY_CAST(body AS DOUBLE))
         THEN TRY_CAST(body AS DOUBLE) END AS value,
    value AS value_text,
    coalesce(body <> '' AND NOT regexp_full_match(body, '{_NUMBER}')
             AND NOT regexp_full_match(lower(body), '[+-]?(nan|inf|infinity)'), false) AS bad_text,
    quality, received_at
  FROM stripped
),
dedup AS (
  SELECT seq, tag, ts, value, value_text, quality, bad_text FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY seq) AS rn
    FROM typed WHERE ts IS NOT NULL)
  WHERE rn = 1
)"""

ROLES_CTE = """
roles AS (
  SELECT tank, 'temp' AS signal, temp_tag AS tag, 0 AS role_pos FROM tank_catalog
  UNION ALL SELECT tank, 'level', level_tag, 1 FROM tank_catalog
  UNION ALL SELECT tank, 'pump', pump_tag, 2 FROM tank_catalog
  UNION ALL SELECT tank, 'density', density_tag, 3 FROM tank_catalog
  UNION ALL SELECT tank, 'kilos', kilos_tag, 4 FROM tank_catalog
  UNION ALL SELECT tank, 'gcas', gcas_tag, 5 FROM tank_catalog
  UNION ALL SELECT tank, 'discharge', discharge_tag, 6 FROM tank_catalog
),
usable_roles AS (
  SELECT * FROM roles WHERE tag IS NOT NULL AND trim(tag) <> ''
)"""


def _pivot(source: str, value: str, text: str, keys: str, group: str | None = None) -> str:
    """Pivot role rows of ``source`` into reading columns grouped by ``keys``."""

    def num(role: str) -> str:
        return f"max(CASE WHEN signal = '{role}' THEN {value} END)"

    return f"""
  SELECT {keys},
    {num('level')} AS level, {num('temp')} AS temp, {num('density')} AS density,
    {num('kilos')} AS kilos, max(CASE WHEN signal = 'gcas' THEN {text} END) AS gcas,
    {num('pump')} AS pump, {num('discharge')} AS discharge_pct
  FROM {source} GROUP BY {group or keys}"""


# ---------------------------------------------------------------- samples

SAMPLE_PARSE_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT seq, tag, ts, value, value_text, bad_text, quality, received_at FROM typed
"""

SAMPLE_DEDUP_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT seq, tag, ts, value, value_text, quality FROM dedup
"""

GOOD_QUALITY_SAMPLES_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT seq, tag, ts, value, value_text FROM typed WHERE ts IS NOT NULL AND quality = 3
"""

MASKED_QUALITY_SAMPLES_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT seq, tag, ts,
  CASE WHEN quality <> 0 THEN value END AS value,
  CASE WHEN quality <> 0 THEN value_text END AS value_text,
  quality
FROM typed WHERE ts IS NOT NULL
"""

PREVIOUS_DAY_SAMPLES_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT seq, tag, ts, value, value_text, quality FROM typed
WHERE ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-01 23:59:59'
"""

LATE_SAMPLE_AUDIT_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT tag, CAST(ts AS DATE) AS day, count(*) AS sample_count,
  sum(CASE WHEN received_at >= CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) THEN 1 ELSE 0 END)::BIGINT AS late_count,
  max(received_at) AS last_received
FROM typed WHERE ts IS NOT NULL GROUP BY ALL
"""

TAGGED_SAMPLES_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE}
SELECT r.tank, r.signal, d.ts, d.tag, d.seq, d.value, d.value_text, d.quality
FROM dedup d JOIN usable_roles r ON d.tag = r.tag
"""

CATALOG_SIGNALS_SQL = f"""
WITH {ROLES_CTE},
listed AS (SELECT * FROM roles WHERE signal <> 'discharge' OR tag IS NOT NULL),
present AS (SELECT DISTINCT tag FROM tag_samples)
SELECT l.tank, l.signal, l.tag, l.signal <> 'discharge' AS required,
  CASE WHEN l.tag IS NULL OR trim(l.tag) = '' THEN 'blank'
       WHEN (SELECT count(*) FROM listed o WHERE o.tank = l.tank AND o.tag = l.tag) > 1 THEN 'shared'
       WHEN l.tag NOT IN (SELECT tag FROM present) THEN 'unmatched'
       ELSE 'ok' END AS status
FROM listed l
"""

EXTRA_PUMP_LIST_SQL = """
WITH parts AS (
  SELECT tank, string_split(extra_pumps, ', ') AS pumps FROM tank_config WHERE extra_pumps IS NOT NULL
),
items AS (
  SELECT tank, CAST(i - 1 AS INTEGER) AS pos, pumps[i] AS pump
  FROM parts, generate_series(1, len(pumps)) AS g(i)
)
SELECT tank, pos, pump, pump IN (SELECT DISTINCT tag FROM tag_samples) AS has_data FROM items
"""

# ---------------------------------------------------------------- extraction

LAB_READINGS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
grid AS (SELECT unnest(generate_series({SPAN_START}, {SPAN_END}, INTERVAL 120 SECOND)) AS g),
role_samples AS (
  SELECT r.tank, r.signal, d.ts, d.value, d.value_text, d.quality
  FROM dedup d JOIN usable_roles r ON d.tag = r.tag
  WHERE d.ts BETWEEN {SPAN_START} AND {SPAN_END}
),
cells AS (
  SELECT r.tank, r.signal, grid.g
  FROM usable_roles r JOIN (SELECT DISTINCT tank FROM role_samples) t ON r.tank = t.tank, grid
),
held AS (
  SELECT c.tank, c.signal, c.g, s.value, s.value_text, s.quality
  FROM cells c ASOF LEFT JOIN role_samples s
    ON c.tank = s.tank AND c.signal = s.signal AND c.g >= s.ts
)
{_pivot('held', 'CASE WHEN quality <> 0 THEN value END', 'CASE WHEN quality <> 0 THEN value_text END', 'tank, g AS ts', 'tank, g')}
"""

RAW_READINGS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY seq) AS rn FROM typed
    WHERE quality = 3 AND ts BETWEEN {SPAN_START} AND {SPAN_END})
  WHERE rn = 1
),
role_samples AS (SELECT r.tank, r.signal, g.* FROM good g JOIN usable_roles r ON g.tag = r.tag)
{_pivot('role_samples', 'value', 'value_text', 'tank, ts')}
"""

RESAMPLE_HOLD_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
grid AS (SELECT unnest(generate_series({SPAN_START}, {SPAN_END}, INTERVAL 120 SECOND)) AS g),
windowed AS (SELECT * FROM dedup WHERE ts BETWEEN {SPAN_START} AND {SPAN_END}),
cells AS (SELECT t.tag, grid.g FROM (SELECT DISTINCT tag FROM windowed) t, grid)
SELECT c.tag, c.g AS ts, s.ts AS sample_ts, s.value, s.value_text, s.quality
FROM cells c ASOF LEFT JOIN windowed s ON c.tag = s.tag AND c.g >= s.ts
"""

RESAMPLE_LINEAR_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
grid AS (SELECT unnest(generate_series({SPAN_START}, {SPAN_END}, INTERVAL 120 SECOND)) AS g),
windowed AS (SELECT tag, ts, value FROM dedup
             WHERE ts BETWEEN {SPAN_START} AND {SPAN_END} AND value IS NOT NULL),
cells AS (SELECT t.tag, grid.g FROM (SELECT DISTINCT tag FROM windowed) t, grid),
before AS (
  SELECT c.tag, c.g, s.ts AS t0, s.value AS v0
  FROM cells c ASOF LEFT JOIN windowed s ON c.tag = s.tag AND c.g >= s.ts
),
around AS (
  SELECT b.*, s.ts AS t1, s.value AS v1
  FROM before b ASOF LEFT JOIN windowed s ON b.tag = s.tag AND b.g < s.ts
)
SELECT tag, g AS ts,
  CASE WHEN t0 = g THEN v0
       WHEN t0 IS NOT NULL AND t1 IS NOT NULL
       THEN v0 + (v1 - v0) * epoch(g - t0) / epoch(t1 - t0) END AS value
FROM around
"""

INTERPOLATED_READINGS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
grid AS (SELECT unnest(generate_series({SPAN_START}, {SPAN_END}, INTERVAL 120 SECOND)) AS g),
good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY seq) AS rn FROM typed
    WHERE quality = 3 AND ts BETWEEN {SPAN_START} AND {SPAN_END})
  WHERE rn = 1
),
numeric_samples AS (
  SELECT r.tank, r.signal, g.ts, g.value FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY seq) AS rn2 FROM typed
      WHERE quality = 3 AND value IS NOT NULL AND ts BETWEEN {SPAN_START} AND {SPAN_END})
    WHERE rn2 = 1) g
  JOIN usable_roles r ON g.tag = r.tag WHERE r.signal <> 'gcas'
),
gcas_samples AS (
  SELECT r.tank, g.ts, g.value_text FROM good g JOIN usable_roles r ON g.tag = r.tag WHERE r.signal = 'gcas'
),
tanks AS (SELECT DISTINCT tank FROM numeric_samples),
cells AS (
  SELECT r.tank, r.signal, grid.g FROM usable_roles r JOIN tanks t ON r.tank = t.tank, grid
  WHERE r.signal <> 'gcas'
),
before AS (
  SELECT c.*, s.ts AS t0, s.value AS v0
  FROM cells c ASOF LEFT JOIN numeric_samples s ON c.tank = s.tank AND c.signal = s.signal AND c.g >= s.ts
),
around AS (
  SELECT b.*, s.ts AS t1, s.value AS v1
  FROM before b ASOF LEFT JOIN numeric_samples s ON b.tank = s.tank AND b.signal = s.signal AND b.g < s.ts
),
valued AS (
  SELECT tank, signal, g,
    CASE WHEN t0 = g THEN v0
         WHEN t0 IS NOT NULL AND t1 IS NOT NULL
         THEN v0 + (v1 - v0) * epoch(g - t0) / epoch(t1 - t0) END AS value
  FROM around
),
gcas_cells AS (
  SELECT t.tank, grid.g, s.value_text
  FROM (SELECT tank FROM tanks) t CROSS JOIN grid
  ASOF LEFT JOIN gcas_samples s ON t.tank = s.tank AND grid.g >= s.ts
),
numeric_wide AS ({_pivot('valued', 'value', 'NULL', 'tank, g')})
SELECT n.tank, n.g AS ts, n.level, n.temp, n.density, n.kilos, gc.value_text AS gcas, n.pump, n.discharge_pct
FROM numeric_wide n LEFT JOIN gcas_cells gc ON n.tank = gc.tank AND n.g = gc.g
"""

PAYLOAD_INGEST_SQL = """
WITH unique_payloads AS (
  SELECT tag, request_start, request_end, body, min(payload_id) AS payload_id
  FROM tag_payloads GROUP BY tag, request_start, request_end, body
),
parsed AS (
  SELECT payload_id, tag, TRY_CAST(body AS JSON) AS j FROM unique_payloads
),
readable AS (
  SELECT payload_id, tag, j FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.Data') = 'ARRAY' AND json_array_length(j, '$.Data') > 0
),
samples AS (
  SELECT payload_id, tag, j -> '$.Data[0].Samples' AS s FROM readable
),
items AS (
  SELECT payload_id, tag, CAST(i AS INTEGER) AS pos, s -> ('$[' || i || ']') AS item
  FROM samples, generate_series(0, CAST(coalesce(json_array_length(s), 0) AS BIGINT) - 1) AS g(i)
)
SELECT payload_id, pos, tag,
  CASE WHEN regexp_full_match(item ->> 'TimeStamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z')
       THEN try_strptime(substr(item ->> 'TimeStamp', 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts,
  CASE WHEN regexp_full_match(trim(item ->> 'Value'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(item ->> 'Value') AS DOUBLE) END AS value,
  item ->> 'Value' AS value_text,
  CAST(item ->> 'Quality' AS INTEGER) AS quality
FROM items
"""

# ---------------------------------------------------------------- daily transformation


def _fill(col: str) -> str:
    """Linear fill by row position of ``col`` within the run (needs i_/v_/j_/w_ columns)."""
    return (
        f"coalesce({col}, CASE WHEN j_{col} IS NOT NULL THEN "
        f"v_{col} + (w_{col} - v_{col}) * (pos - i_{col}) / (j_{col} - i_{col}) END, v_{col}) AS {col}"
    )


def _neighbours(col: str) -> str:
    past = "OVER (PARTITION BY tank, day ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    future = "OVER (PARTITION BY tank, day ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return (
        f"last_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {past} AS i_{col}, "
        f"last_value({col} IGNORE NULLS) {past} AS v_{col}, "
        f"first_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {future} AS j_{col}, "
        f"first_value({col} IGNORE NULLS) {future} AS w_{col}"
    )


_FILLED = ["level", "temp", "density", "kilos", "level_prev", "level_roc", "discharge_pct"]

# Readings sources of the per-run chain.  Each defines ``lab(tank, day, ts,
# level, temp, density, kilos, gcas, pump, discharge_pct, bad)`` with one row
# per run row (``day`` keys the run) and ``pump_held(tank, day, ts, pump_pos,
# state)`` with each extra pump's state at those rows before filling.
LAB_DAILY_SOURCE = f"""
day_grid AS (
  SELECT day, unnest(generate_series(CAST(day AS TIMESTAMP),
                                     CAST(day AS TIMESTAMP) + INTERVAL 86399 SECOND,
                                     INTERVAL 120 SECOND)) AS g
  FROM days
),
role_samples AS (
  SELECT r.tank, r.signal, CAST(d.ts AS DATE) AS day, d.ts, d.value, d.value_text, d.quality, d.bad_text
  FROM dedup d JOIN run_roles r ON d.tag = r.tag
  WHERE d.ts BETWEEN {SPAN_START} AND {SPAN_END}
),
present AS (SELECT DISTINCT tank, day FROM role_samples),
cells AS (
  SELECT p.tank, p.day, r.signal, dg.g
  FROM present p JOIN run_roles r ON p.tank = r.tank JOIN day_grid dg ON p.day = dg.day
),
held AS (
  SELECT c.tank, c.day, c.signal, c.g, s.value, s.value_text, s.quality, s.bad_text
  FROM cells c ASOF LEFT JOIN role_samples s
    ON c.tank = s.tank AND c.signal = s.signal AND c.day = s.day AND c.g >= s.ts
),
lab AS (
  SELECT tank, day, g AS ts,
    max(CASE WHEN signal = 'level' AND quality <> 0 THEN value END) AS level,
    max(CASE WHEN signal = 'temp' AND quality <> 0 THEN value END) AS temp,
    max(CASE WHEN signal = 'density' AND quality <> 0 THEN value END) AS density,
    max(CASE WHEN signal = 'kilos' AND quality <> 0 THEN value END) AS kilos,
    max(CASE WHEN signal = 'gcas' AND quality <> 0 THEN value_text END) AS gcas,
    max(CASE WHEN signal = 'pump' AND quality <> 0 THEN value END) AS pump,
    max(CASE WHEN signal = 'discharge' AND quality <> 0 THEN value END) AS discharge_pct,
    coalesce(bool_or(signal <> 'gcas' AND quality <> 0 AND bad_text), false) AS bad
  FROM held GROUP BY tank, day, g
),
pump_samples AS (
  SELECT d.tag, CAST(d.ts AS DATE) AS day, d.ts, CASE WHEN d.quality <> 0 THEN d.value END AS state
  FROM dedup d WHERE d.tag IN (SELECT pump_tag FROM pump_list) AND d.ts BETWEEN {SPAN_START} AND {SPAN_END}
),
pump_cells AS (
  SELECT lab.tank, lab.day, lab.ts, p.pump_pos, p.pump_tag FROM lab JOIN pump_list p ON lab.tank = p.tank
),
pump_held AS (
  SELECT c.tank, c.day, c.ts, c.pump_pos, s.state
  FROM pump_cells c ASOF LEFT JOIN pump_samples s
    ON c.pump_tag = s.tag AND c.day = s.day AND c.ts >= s.ts
)"""


def _chain(source: str) -> str:
    """The per-run chain over a readings source: pumps, lag, fill, cycles,
    capacity, phases and the report measures (``audited``)."""
    return f"""
{TYPED_SAMPLES_CTE}, {ROLES_CTE},
listed AS (
  SELECT c.tank, c.extra_pumps, c.list_position FROM tank_config c
  WHERE c.tank IN (SELECT tank FROM tank_catalog)
),
pump_list AS (
  SELECT l.tank, i - 1 AS pump_pos, string_split(l.extra_pumps, ', ')[i] AS pump_tag
  FROM listed l, generate_series(1, len(string_split(l.extra_pumps, ', '))) AS gs(i)
  WHERE l.extra_pumps IS NOT NULL
),
run_roles AS (SELECT r.* FROM usable_roles r WHERE r.tank IN (SELECT tank FROM listed)),
days AS (
  SELECT CAST(unnest(generate_series(DATE '2026-02-25', DATE '2026-03-03', INTERVAL 1 DAY)) AS DATE) AS day
),
{source},
pump_filled AS (
  SELECT tank, day, ts, CAST(trunc(coalesce(
      last_value(state IGNORE NULLS) OVER (PARTITION BY tank, day, pump_pos ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(state IGNORE NULLS) OVER (PARTITION BY tank, day, pump_pos ORDER BY ts
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      0)) AS INTEGER) AS state
  FROM pump_held
),
extra AS (SELECT tank, day, ts, bit_or(state) AS extra_pump FROM pump_filled GROUP BY ALL),
step1 AS (
  SELECT lab.*, l.extra_pumps IS NOT NULL AS has_extras, e.extra_pump,
    row_number() OVER run_w AS pos,
    last_value(lab.pump IGNORE NULLS) OVER (run_w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS main_ff,
    CASE WHEN row_number() OVER run_w = 1
         THEN CASE WHEN lead(lab.ts) OVER run_w IS NOT NULL THEN lab.level END
         ELSE lag(lab.level) OVER run_w END AS level_prev,
    CASE WHEN row_number() OVER run_w = 1
         THEN (lead(lab.level) OVER run_w - lab.level) * 100
         ELSE (lab.level - lag(lab.level) OVER run_w) * 100 END AS level_roc,
    bool_or(lab.bad) OVER (PARTITION BY lab.tank, lab.day) AS bad_run
  FROM lab JOIN listed l ON lab.tank = l.tank
  LEFT JOIN extra e ON lab.tank = e.tank AND lab.day = e.day AND lab.ts = e.ts
  WINDOW run_w AS (PARTITION BY lab.tank, lab.day ORDER BY lab.ts)
),
step2 AS (
  SELECT *,
    CASE WHEN has_extras AND bool_or(main_ff IS NULL) OVER (PARTITION BY tank, day) THEN 0
         ELSE CAST(trunc(main_ff) AS INTEGER) END AS main_pump
  FROM step1
),
step3 AS (
  SELECT *, {", ".join(_neighbours(c) for c in _FILLED)},
    CASE WHEN extra_pump IS NOT NULL THEN main_pump | extra_pump ELSE main_pump END AS pump_state
  FROM step2
),
filled AS (
  SELECT tank, day, pos, ts, gcas, bad_run, pump_state AS pump, {", ".join(_fill(c) for c in _FILLED)}
  FROM step3
),
starts AS (
  SELECT *,
    pos = 1 OR coalesce(pump - lag(pump) OVER (PARTITION BY tank, day ORDER BY pos) = 1, false) AS is_start
  FROM filled
),
cycles AS (
  SELECT *,
    last_value(CASE WHEN is_start THEN ts END IGNORE NULLS)
      OVER (PARTITION BY tank, day ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_id,
    CASE WHEN level <> 0 THEN kilos / level END AS kg_per_pct,
    CASE WHEN level <> 0 THEN kilos / level END * 100 AS usable_volume
  FROM starts
),
capacity AS (
  SELECT *, avg(usable_volume) OVER (PARTITION BY tank, day) AS tank_size FROM cycles
),
phases AS (
  SELECT tank, day, event_id,
    CASE WHEN pump = 0 THEN 'Discharge' ELSE 'Unloading' END AS event_type,
    min(ts) AS first_ts, max(ts) AS last_ts,
    avg(level) AS level_mean, min(level) AS level_min, max(level) AS level_max,
    avg(level_roc) AS roc_mean, min(level_roc) AS roc_min, max(level_roc) AS roc_max,
    avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max,
    avg(usable_volume) AS total_volume, avg(kg_per_pct) AS kg_per_pct_mean,
    avg(density) AS density_mean, avg(discharge_pct) AS discharge_pct_mean,
    max(tank_size) AS tank_size, bool_or(bad_run) AS bad_run
  FROM capacity WHERE pump IN (0, 1)
  GROUP BY tank, day, event_id, CASE WHEN pump = 0 THEN 'Discharge' ELSE 'Unloading' END
),
rejected_tanks AS (
  SELECT tank FROM tank_config WHERE tank NOT IN (SELECT tank FROM tank_catalog)
  UNION SELECT tank FROM roles
  WHERE signal <> 'discharge' AND (tag IS NULL OR trim(tag) = '') AND tank IN (SELECT tank FROM tank_config)
),
measured AS (
  SELECT p.*,
    level_max - level_min AS span,
    CAST(epoch(last_ts - first_ts) AS DOUBLE) AS seconds,
    CAST(epoch(last_ts - first_ts) AS DOUBLE) / 60 AS minutes,
    CAST(epoch(last_ts - first_ts) AS DOUBLE) / 3600 AS hours,
    f.factor
  FROM phases p LEFT JOIN tank_factors f ON p.tank = f.tank
  WHERE NOT p.bad_run AND p.tank NOT IN (SELECT tank FROM rejected_tanks)
),
measured2 AS (
  SELECT *,
    span * density_mean * kg_per_pct_mean AS mass,
    CASE WHEN factor IS NOT NULL THEN span * factor ELSE span * density_mean * kg_per_pct_mean END AS qty_kg
  FROM measured
),
audited AS (
  SELECT event_id,
    CASE WHEN floor(seconds / 3600) > 0 THEN CAST(CAST(floor(seconds / 3600) AS BIGINT) AS VARCHAR) || ' hours' ELSE '' END
      || ' ' || CAST(CAST(floor(seconds / 60) AS BIGINT) % 60 AS VARCHAR) || ' minutes' AS duration_label,
    first_ts, last_ts, level_mean, level_min, level_max, temp_mean, temp_min, temp_max, seconds,
    total_volume / 1000 AS total_volume,
    CASE WHEN seconds <> 0 THEN span / 100 * tank_size / seconds * 60 END / 1000 AS approx_rate,
    minutes, hours,
    qty_kg / 1000 AS quantity,
    CASE WHEN hours <> 0 THEN mass / hours END / 1000 AS rate_per_hour,
    CASE WHEN minutes <> 0 THEN mass / minutes END / 1000 AS rate_per_minute,
    event_type, tank, discharge_pct_mean,
    coalesce(CASE WHEN event_type = 'Unloading' THEN qty_kg / 79000 END, 0.0) AS rail_spot_ratio,
    lpad(CAST(CAST(floor((dayofyear(event_id) + 7 - (dayofweek(event_id) + 1)) / 7) AS BIGINT) AS VARCHAR), 2, '0') AS week,
    'Lima' AS site, 1702 AS plant_code,
    CASE WHEN NOT (minutes > 20) THEN 'short'
         WHEN NOT (coalesce(level_mean BETWEEN 0 AND 100, true) AND coalesce(level_min BETWEEN 0 AND 100, true)
                   AND coalesce(level_max BETWEEN 0 AND 100, true)) THEN 'level_range' END AS drop_reason,
    day AS run
  FROM measured2
)"""


DAILY_CHAIN_CTE = _chain(LAB_DAILY_SOURCE)

_REPORT_COLUMNS = (
    "event_id, duration_label, first_ts, last_ts, level_mean, level_min, level_max, temp_mean, "
    "temp_min, temp_max, seconds, total_volume, approx_rate, minutes, hours, quantity, "
    "rate_per_hour, rate_per_minute, event_type, tank, discharge_pct_mean, rail_spot_ratio, "
    "week, site, plant_code"
)

COMBINED_PUMP_STATE_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT tank, day, ts, pump FROM filled
"""

FILLED_READINGS_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT tank, ts, level, temp, density, kilos, gcas, pump, discharge_pct, level_prev, level_roc FROM filled
"""

PUMP_CYCLES_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT tank, ts, pump, is_start, event_id FROM cycles
"""

TANK_CAPACITY_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT tank, ts, kg_per_pct, usable_volume, tank_size FROM capacity
"""

PHASE_SUMMARY_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT tank, event_id, event_type, first_ts, last_ts, level_mean, level_min, level_max,
  roc_mean, roc_min, roc_max, temp_mean, temp_min, temp_max, total_volume, kg_per_pct_mean,
  density_mean, discharge_pct_mean
FROM phases
"""

TANK_EVENT_REPORT_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT {_REPORT_COLUMNS} FROM audited WHERE drop_reason IS NULL
"""

PHASE_MEASURES_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT {_REPORT_COLUMNS}, drop_reason FROM audited
"""

WEEKLY_UNLOAD_SUMMARY_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT tank, week, count(*) AS deliveries, sum(quantity) AS quantity_t,
  sum(rail_spot_ratio) AS rail_spots, min(event_id) AS first_event
FROM audited WHERE drop_reason IS NULL AND event_type = 'Unloading'
GROUP BY tank, week
"""

DAILY_CALIBRATION_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT * FROM (
  SELECT tank, CAST(event_id AS DATE) AS day,
    avg(kg_per_pct) AS kg_per_pct_mean, min(kg_per_pct) AS kg_per_pct_min, max(kg_per_pct) AS kg_per_pct_max,
    avg(usable_volume) AS usable_volume_mean, min(usable_volume) AS usable_volume_min,
    max(usable_volume) AS usable_volume_max, avg(density) AS density_mean,
    CAST(year(CAST(event_id AS DATE)) AS INTEGER) AS year,
    CAST(month(CAST(event_id AS DATE)) AS INTEGER) AS month,
    CAST(day(CAST(event_id AS DATE)) AS INTEGER) AS day_of_month
  FROM capacity
  WHERE NOT bad_run AND tank NOT IN (SELECT tank FROM rejected_tanks)
  GROUP BY tank, CAST(event_id AS DATE))
WHERE kg_per_pct_mean IS NOT NULL AND kg_per_pct_min IS NOT NULL AND kg_per_pct_max IS NOT NULL
  AND usable_volume_mean IS NOT NULL AND usable_volume_min IS NOT NULL
  AND usable_volume_max IS NOT NULL AND density_mean IS NOT NULL
"""

TANK_QUARANTINE_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT c.tank, d.day, 'not_in_catalog' AS reason
FROM tank_config c, days d WHERE c.tank NOT IN (SELECT tank FROM tank_catalog)
UNION ALL
SELECT t.tank, d.day, 'missing_tag' FROM (
  SELECT DISTINCT tank FROM roles
  WHERE signal <> 'discharge' AND (tag IS NULL OR trim(tag) = '') AND tank IN (SELECT tank FROM tank_config)
) t, days d
UNION ALL
SELECT tank, day, 'bad_text' FROM lab GROUP BY tank, day HAVING bool_or(bad)
"""

# The whole window as one run per tank: one grid, values held across midnight.
LAB_SPAN_SOURCE = (
    LAB_DAILY_SOURCE.replace("CAST(d.ts AS DATE) AS day", "DATE '2026-02-25' AS day")
    .replace(
        """day_grid AS (
  SELECT day, unnest(generate_series(CAST(day AS TIMESTAMP),
                                     CAST(day AS TIMESTAMP) + INTERVAL 86399 SECOND,
                                     INTERVAL 120 SECOND)) AS g
  FROM days
)""",
        f"""day_grid AS (
  SELECT DATE '2026-02-25' AS day, unnest(generate_series({SPAN_START}, {SPAN_END}, INTERVAL 120 SECOND)) AS g
)""",
    )
)

RAW_SOURCE = f"""
good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY seq) AS rn FROM typed
    WHERE quality = 3 AND ts BETWEEN {SPAN_START} AND {SPAN_END})
  WHERE rn = 1
),
role_samples AS (
  SELECT r.tank, r.signal, g.ts, g.value, g.value_text, g.quality, g.bad_text
  FROM good g JOIN run_roles r ON g.tag = r.tag
),
lab AS (
  SELECT tank, CAST(ts AS DATE) AS day, ts,
    max(CASE WHEN signal = 'level' THEN value END) AS level,
    max(CASE WHEN signal = 'temp' THEN value END) AS temp,
    max(CASE WHEN signal = 'density' THEN value END) AS density,
    max(CASE WHEN signal = 'kilos' THEN value END) AS kilos,
    max(CASE WHEN signal = 'gcas' THEN value_text END) AS gcas,
    max(CASE WHEN signal = 'pump' THEN value END) AS pump,
    max(CASE WHEN signal = 'discharge' THEN value END) AS discharge_pct,
    coalesce(bool_or(signal <> 'gcas' AND bad_text), false) AS bad
  FROM role_samples GROUP BY tank, ts
),
pump_cells AS (
  SELECT lab.tank, lab.day, lab.ts, p.pump_pos, p.pump_tag FROM lab JOIN pump_list p ON lab.tank = p.tank
),
pump_held AS (
  SELECT c.tank, c.day, c.ts, c.pump_pos, g.value AS state
  FROM pump_cells c LEFT JOIN good g ON g.tag = c.pump_tag AND g.ts = c.ts
)"""

PAYLOAD_SAMPLES_CTE = """
unique_payloads AS (
  SELECT tag, request_start, request_end, body, min(payload_id) AS payload_id, min(mode) AS mode
  FROM tag_payloads GROUP BY tag, request_start, request_end, body
),
parsed_payloads AS (
  SELECT payload_id, tag, mode, request_start, TRY_CAST(body AS JSON) AS j FROM unique_payloads
),
classified AS (
  SELECT *, j IS NOT NULL AND json_type(j, '$.Data') = 'ARRAY' AND json_array_length(j, '$.Data') > 0 AS readable
  FROM parsed_payloads
),
payload_items AS (
  SELECT payload_id, tag, mode, CAST(i AS INTEGER) AS pos, (j -> '$.Data[0].Samples') -> ('$[' || i || ']') AS item
  FROM classified,
       generate_series(0, CAST(coalesce(json_array_length(j -> '$.Data[0].Samples'), 0) AS BIGINT) - 1) AS g(i)
  WHERE readable
),
payload_typed AS (
  SELECT payload_id, pos, tag, mode,
    CASE WHEN regexp_full_match(item ->> 'TimeStamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z')
         THEN try_strptime(substr(item ->> 'TimeStamp', 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(trim(item ->> 'Value'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(item ->> 'Value') AS DOUBLE) END AS value,
    item ->> 'Value' AS value_text,
    CAST(item ->> 'Quality' AS INTEGER) AS quality,
    coalesce(trim(item ->> 'Value') <> ''
      AND NOT regexp_full_match(trim(item ->> 'Value'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT regexp_full_match(lower(trim(item ->> 'Value')), '[+-]?(nan|inf|infinity)'), false) AS bad_text
  FROM payload_items
),
payload_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY payload_id, pos) AS rn
    FROM payload_typed WHERE ts IS NOT NULL AND lower(mode) = 'lab')
  WHERE rn = 1
)"""

PAYLOAD_SOURCE = f"""
{PAYLOAD_SAMPLES_CTE},
failed_days AS (
  SELECT tag, CAST(request_start AS DATE) AS day FROM classified
  GROUP BY tag, CAST(request_start AS DATE) HAVING NOT bool_or(readable)
),
failed_runs AS (
  SELECT DISTINCT r.tank, f.day FROM run_roles r JOIN failed_days f ON r.tag = f.tag WHERE r.signal <> 'discharge'
),
role_samples AS (
  SELECT r.tank, r.signal, p.ts, p.value, p.value_text, p.quality, p.bad_text
  FROM payload_first p JOIN run_roles r ON p.tag = r.tag
  WHERE p.ts BETWEEN {SPAN_START} AND {SPAN_END}
),
lab AS (
  SELECT * FROM (
    SELECT tank, CAST(ts AS DATE) AS day, ts,
      max(CASE WHEN signal = 'level' AND quality <> 0 THEN value END) AS level,
      max(CASE WHEN signal = 'temp' AND quality <> 0 THEN value END) AS temp,
      max(CASE WHEN signal = 'density' AND quality <> 0 THEN value END) AS density,
      max(CASE WHEN signal = 'kilos' AND quality <> 0 THEN value END) AS kilos,
      max(CASE WHEN signal = 'gcas' AND quality <> 0 THEN value_text END) AS gcas,
      max(CASE WHEN signal = 'pump' AND quality <> 0 THEN value END) AS pump,
      max(CASE WHEN signal = 'discharge' AND quality <> 0 THEN value END) AS discharge_pct,
      coalesce(bool_or(signal <> 'gcas' AND quality <> 0 AND bad_text), false) AS bad
    FROM role_samples GROUP BY tank, ts) x
  WHERE (tank, day) NOT IN (SELECT (tank, day) FROM failed_runs)
),
pump_cells AS (
  SELECT lab.tank, lab.day, lab.ts, p.pump_pos, p.pump_tag FROM lab JOIN pump_list p ON lab.tank = p.tank
),
pump_held AS (
  SELECT c.tank, c.day, c.ts, c.pump_pos, CASE WHEN p.quality <> 0 THEN p.value END AS state
  FROM pump_cells c LEFT JOIN payload_first p ON p.tag = c.pump_tag AND p.ts = c.ts
)"""

RAW_MODE_EVENT_REPORT_SQL = f"""
WITH {_chain(RAW_SOURCE)}
SELECT {_REPORT_COLUMNS} FROM audited WHERE drop_reason IS NULL
"""

SPAN_EVENT_REPORT_SQL = f"""
WITH {_chain(LAB_SPAN_SOURCE)}
SELECT {_REPORT_COLUMNS} FROM audited WHERE drop_reason IS NULL
"""

PAYLOAD_EVENT_REPORT_SQL = f"""
WITH {_chain(PAYLOAD_SOURCE)}
SELECT {_REPORT_COLUMNS} FROM audited WHERE drop_reason IS NULL
"""

PAYLOAD_READINGS_SQL = f"""
WITH {PAYLOAD_SAMPLES_CTE}, {ROLES_CTE},
role_samples AS (
  SELECT r.tank, r.signal, p.ts, p.value, p.value_text, p.quality
  FROM payload_first p JOIN usable_roles r ON p.tag = r.tag
)
{_pivot('role_samples', 'CASE WHEN quality <> 0 THEN value END', 'CASE WHEN quality <> 0 THEN value_text END', 'tank, ts')}
"""

DAILY_TANK_REPORT_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT {_REPORT_COLUMNS}, CAST(a.run + 1 AS DATE) AS run_date, c.list_position AS tank_order
FROM audited a LEFT JOIN tank_config c USING (tank)
WHERE drop_reason IS NULL AND a.run = DATE '2026-03-01'
"""

REPORT_BACKFILL_SQL = f"""
WITH {DAILY_CHAIN_CTE}
SELECT {_REPORT_COLUMNS}, CAST(a.run + 1 AS DATE) AS run_date, c.list_position AS tank_order
FROM audited a LEFT JOIN tank_config c USING (tank)
WHERE drop_reason IS NULL
"""

# The refreshed report must equal the report over the whole table.
LATE_SAMPLE_REFRESH_SQL = TANK_EVENT_REPORT_SQL

SIGNAL_COMPLETENESS_SQL = f"""
WITH {DAILY_CHAIN_CTE},
all_present AS (
  SELECT DISTINCT r.tank, CAST(d.ts AS DATE) AS day
  FROM dedup d JOIN usable_roles r ON d.tag = r.tag
  WHERE d.ts BETWEEN {SPAN_START} AND {SPAN_END}
),
all_cells AS (
  SELECT p.tank, p.day, r.signal, dg.g
  FROM all_present p JOIN usable_roles r ON p.tank = r.tank JOIN day_grid dg ON p.day = dg.day
),
all_held AS (
  SELECT c.tank, c.day, c.signal, c.g, s.value, s.value_text, s.quality
  FROM all_cells c ASOF LEFT JOIN (
    SELECT r.tank, r.signal, CAST(d.ts AS DATE) AS day, d.ts, d.value, d.value_text, d.quality
    FROM dedup d JOIN usable_roles r ON d.tag = r.tag WHERE d.ts BETWEEN {SPAN_START} AND {SPAN_END}) s
    ON c.tank = s.tank AND c.signal = s.signal AND c.day = s.day AND c.g >= s.ts
),
filled_counts AS (
  SELECT tank, day, signal,
    count(CASE WHEN quality <> 0 THEN (CASE WHEN signal = 'gcas' THEN value_text ELSE CAST(value AS VARCHAR) END) END) AS n
  FROM all_held GROUP BY ALL
),
listed_roles AS (SELECT * FROM roles WHERE signal <> 'discharge' OR tag IS NOT NULL),
seen AS (SELECT DISTINCT tag, CAST(ts AS DATE) AS day FROM dedup)
SELECT r.tank, r.signal, d.day, CAST(coalesce(f.n, 0) AS INTEGER) AS filled,
  CASE WHEN r.tag IS NULL OR trim(r.tag) = '' THEN 'blank'
       WHEN (r.tag, d.day) NOT IN (SELECT (tag, day) FROM seen) THEN 'no_samples'
       ELSE 'ok' END AS status
FROM listed_roles r CROSS JOIN days d
LEFT JOIN filled_counts f ON f.tank = r.tank AND f.day = d.day AND f.signal = r.signal
"""

WIDE_UNPIVOT_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
chosen AS (
  SELECT tank FROM tank_config WHERE tank IN (SELECT tank FROM tank_catalog)
  ORDER BY list_position, tank LIMIT 3
),
good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, ts ORDER BY seq) AS rn FROM typed
    WHERE quality = 3 AND ts BETWEEN {SPAN_START} AND {SPAN_END})
  WHERE rn = 1
),
role_samples AS (
  SELECT r.tank, r.signal, g.ts, g.value, g.value_text
  FROM good g JOIN usable_roles r ON g.tag = r.tag WHERE r.tank IN (SELECT tank FROM chosen)
),
raw AS ({_pivot('role_samples', 'value', 'value_text', 'tank, ts')}),
times AS (SELECT DISTINCT ts FROM raw)
SELECT c.tank, t.ts, r.level, r.temp, r.density, r.kilos, r.gcas, r.pump, r.discharge_pct
FROM chosen c CROSS JOIN times t LEFT JOIN raw r ON r.tank = c.tank AND r.ts = t.ts
"""

POSITION_ALIGNED_READINGS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
day_samples AS (
  SELECT r.tank, r.role_pos, r.signal, d.ts,
    CASE WHEN d.quality <> 0 THEN d.value END AS value,
    CASE WHEN d.quality <> 0 THEN d.value_text END AS value_text,
    row_number() OVER (PARTITION BY r.tank, r.role_pos ORDER BY d.ts) AS position
  FROM dedup d JOIN roles r ON d.tag = r.tag
  WHERE r.signal <> 'discharge' AND r.tag IS NOT NULL
    AND d.ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-01 23:59:59'
),
counts AS (SELECT tank, role_pos, count(*) AS n FROM day_samples GROUP BY ALL),
bounds AS (
  SELECT tank, arg_min(n, role_pos) AS n_rows, max(role_pos) AS ts_role FROM counts GROUP BY tank
),
positions AS (SELECT tank, unnest(generate_series(1, n_rows)) AS position, ts_role FROM bounds)
SELECT p.tank, CAST(p.position AS INTEGER) AS position,
  max(CASE WHEN s.role_pos = p.ts_role THEN s.ts END) AS ts,
  max(CASE WHEN s.signal = 'level' THEN s.value END) AS level,
  max(CASE WHEN s.signal = 'temp' THEN s.value END) AS temp,
  max(CASE WHEN s.signal = 'density' THEN s.value END) AS density,
  max(CASE WHEN s.signal = 'kilos' THEN s.value END) AS kilos,
  max(CASE WHEN s.signal = 'gcas' THEN s.value_text END) AS gcas,
  max(CASE WHEN s.signal = 'pump' THEN s.value END) AS pump,
  CAST(NULL AS DOUBLE) AS discharge_pct
FROM positions p LEFT JOIN day_samples s ON s.tank = p.tank AND s.position = p.position
GROUP BY p.tank, p.position
"""
