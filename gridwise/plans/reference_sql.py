"""Reference SQL (DuckDB dialect) stating what each exact query returns.

Each constant computes one query's result directly from the grid tables,
registered as views under their table names.  The test suite runs them in
DuckDB and compares with the Spark queries; they are written for clarity,
not speed, and share the date and value rules through the helpers below.
"""

from __future__ import annotations


def _trim(col: str) -> str:
    return f"trim({col}, ' ' || chr(9))"


def _parse(col: str) -> str:
    """Date of a raw date text by the import rule, else NULL."""
    t = _trim(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}}') "
            f"THEN CAST(try_strptime(substr({t}, 5), '%b %d %Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def _nan(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _band(pct: str) -> str:
    return (f"(CASE WHEN {pct} > 100 THEN 'overloaded' WHEN {pct} > 85 THEN 'warning' "
            f"ELSE 'normal' END)")


# Usable history: parsed date, total neither NULL nor NaN.
_HISTORY = f"""history AS (
  SELECT grid_id, dt, total_mwh FROM (
    SELECT grid_id, {_parse('date_text')} AS dt, {_nan('total_generation_mwh')} AS total_mwh
    FROM baseline_totals) s
  WHERE dt IS NOT NULL AND total_mwh IS NOT NULL)"""

# Distinct upload lines with parsed date and value.
_LINES = f"""lines AS (
  SELECT grid_id, plant_id, batch_id, row_num, date_text, net_generation_mwh, loaded_at,
         source_file, {_parse('date_text')} AS dt, {_nan('net_generation_mwh')} AS mwh
  FROM (SELECT DISTINCT * FROM plant_readings) d)"""

_YEARLY = """ys AS (SELECT grid_id, CAST(year(dt) AS INT) AS year, sum(total_mwh) AS t
       FROM history GROUP BY ALL),
span AS (SELECT grid_id, min(year) AS y0, max(year) AS y1 FROM ys GROUP BY grid_id),
yrs AS (SELECT grid_id, CAST(unnest(range(y0, y1 + 1)) AS INT) AS year FROM span),
yearly AS (SELECT yrs.grid_id, yrs.year, coalesce(ys.t, 0.0) AS total_mwh
           FROM yrs LEFT JOIN ys USING (grid_id, year))"""

_PROFILE = """profile AS (SELECT grid_id, CAST(month(dt) AS INT) AS month, avg(total_mwh) AS avg_mwh,
                   count(*) AS n FROM history GROUP BY ALL)"""

_PEAK = """peak AS (SELECT grid_id, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
                avg_mwh FROM (SELECT *, row_number() OVER (PARTITION BY grid_id
                              ORDER BY avg_mwh DESC, month) AS rn FROM profile) r
        WHERE rn = 1)"""

_LAST_TWO = """last_two AS (SELECT c.grid_id, c.year AS last_year, c.total_mwh AS last_total,
                    p.total_mwh AS prev_total
                    FROM (SELECT grid_id, max(year) AS ly FROM yearly GROUP BY grid_id) l
                    JOIN yearly c ON c.grid_id = l.grid_id AND c.year = l.ly
                    JOIN yearly p ON p.grid_id = l.grid_id AND p.year = l.ly - 1)"""

BASELINE_SERIES_SQL = f"""WITH {_HISTORY}
SELECT grid_id, dt, total_mwh FROM history ORDER BY grid_id, dt"""

GENERATION_SUMMARY_SQL = f"""WITH {_HISTORY}
SELECT grid_id, count(*) AS n, min(total_mwh) AS min_mwh, max(total_mwh) AS peak_mwh,
       avg(total_mwh) AS avg_mwh
FROM history GROUP BY grid_id"""

YEARLY_TOTALS_SQL = f"""WITH {_HISTORY}, {_YEARLY}
SELECT grid_id, year, total_mwh FROM yearly"""

YOY_GROWTH_SQL = f"""WITH {_HISTORY}, {_YEARLY}, {_LAST_TWO}
SELECT grid_id, last_year, (last_total - prev_total) / NULLIF(prev_total, 0) * 100 AS growth_pct
FROM last_two"""

MONTHLY_PROFILE_SQL = f"""WITH {_HISTORY}, {_PROFILE}
SELECT grid_id, month, avg_mwh, n FROM profile"""

PEAK_MONTH_SQL = f"""WITH {_HISTORY}, {_PROFILE}, {_PEAK}
SELECT grid_id, month, month_name, avg_mwh FROM peak"""

GENERATION_REPORT_SQL = f"""WITH {_HISTORY}, {_YEARLY}, {_LAST_TWO}, {_PROFILE}, {_PEAK},
summary AS (SELECT grid_id, count(*) AS n_points, min(total_mwh) AS min_mwh,
                   max(total_mwh) AS peak_mwh, avg(total_mwh) AS avg_mwh
            FROM history GROUP BY grid_id)
SELECT s.grid_id, s.n_points, s.min_mwh, s.peak_mwh, s.avg_mwh,
       (l.last_total / NULLIF(l.prev_total, 0) - 1) * 100 AS growth_pct,
       p.month_name AS peak_month
FROM summary s LEFT JOIN last_two l USING (grid_id) LEFT JOIN peak p USING (grid_id)"""

LATEST_READING_SQL = f"""WITH {_LINES}
SELECT grid_id, plant_id, dt, mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY dt DESC, mwh DESC, grid_id DESC) AS rn
  FROM lines WHERE dt IS NOT NULL AND mwh IS NOT NULL) r
WHERE rn = 1"""

PLANT_SNAPSHOT_SQL = f"""WITH latest AS ({LATEST_READING_SQL})
SELECT p.plant_id, p.grid_id, {_strip('p.plant_name')} AS plant_name, p.capacity_mw, p.lat, p.lng,
       coalesce(l.mwh, 0.0) AS latest_mwh, l.dt AS latest_dt
FROM plants p LEFT JOIN latest l USING (plant_id)"""

PLANT_PIVOT_SQL = f"""WITH {_LINES},
slots AS (SELECT grid_id, plant_id, row_number() OVER (PARTITION BY grid_id ORDER BY plant_id) AS slot
          FROM plants),
kept AS (SELECT l.grid_id, l.dt, s.slot, l.mwh FROM lines l JOIN slots s USING (plant_id)
         WHERE s.slot <= 6 AND l.dt IS NOT NULL AND l.mwh IS NOT NULL)
SELECT grid_id, dt,
       avg(mwh) FILTER (WHERE slot = 1) AS p1, avg(mwh) FILTER (WHERE slot = 2) AS p2,
       avg(mwh) FILTER (WHERE slot = 3) AS p3, avg(mwh) FILTER (WHERE slot = 4) AS p4,
       avg(mwh) FILTER (WHERE slot = 5) AS p5, avg(mwh) FILTER (WHERE slot = 6) AS p6
FROM kept GROUP BY grid_id, dt"""

PLANT_YEARLY_TOTALS_SQL = f"""WITH {_LINES}
SELECT max(grid_id) AS grid_id, plant_id, CAST(year(dt) AS INT) AS year, sum(mwh) AS total_mwh,
       count(DISTINCT date_trunc('month', dt)) AS n_months
FROM lines WHERE dt IS NOT NULL AND mwh IS NOT NULL GROUP BY plant_id, year(dt)"""

ROLLUP_BASELINE_SQL = f"""WITH {_LINES}
SELECT grid_id, CAST(date_trunc('month', dt) AS DATE) AS dt, sum(mwh) AS total_mwh,
       count(*) AS n_lines
FROM lines WHERE dt IS NOT NULL GROUP BY ALL"""

RECONCILE_BASELINE_SQL = f"""WITH rolled AS ({ROLLUP_BASELINE_SQL}),
stored AS (SELECT grid_id, CAST(date_trunc('month', dt) AS DATE) AS dt, sum(total_mwh) AS stored_mwh
           FROM (SELECT grid_id, {_parse('date_text')} AS dt,
                        {_nan('total_generation_mwh')} AS total_mwh FROM baseline_totals) s
           WHERE dt IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.grid_id, r.grid_id) AS grid_id, coalesce(s.dt, r.dt) AS dt, s.stored_mwh,
       r.total_mwh AS rolled_mwh, s.stored_mwh - r.total_mwh AS diff_mwh
FROM stored s FULL OUTER JOIN rolled r ON s.grid_id = r.grid_id AND s.dt = r.dt"""

STACK_PLANTS_SQL = f"""WITH {_LINES}
SELECT l.grid_id, l.plant_id, {_strip('p.plant_name')} AS plant, l.batch_id, l.row_num, l.dt, l.mwh
FROM lines l LEFT JOIN plants p USING (plant_id)
WHERE l.dt IS NOT NULL AND l.mwh IS NOT NULL"""

PARSE_READING_DATES_SQL = f"""SELECT date_text, {_parse('date_text')} AS dt FROM (
  SELECT date_text FROM plant_readings UNION SELECT date_text FROM baseline_totals) t
WHERE date_text IS NOT NULL"""

IMPORT_PLANT_READINGS_SQL = f"""WITH {_LINES}
SELECT grid_id, plant_id, batch_id, row_num, dt, mwh, loaded_at FROM lines WHERE dt IS NOT NULL"""

QUARANTINE_BAD_READINGS_SQL = f"""WITH {_LINES}
SELECT batch_id, row_num, plant_id, date_text, net_generation_mwh,
       CASE WHEN {_trim('date_text')} IS NULL OR {_trim('date_text')} = '' THEN 'missing_date'
            ELSE 'bad_date' END AS reason
FROM lines WHERE dt IS NULL"""

MERGE_READINGS_SQL = f"""WITH l AS (
  SELECT grid_id, plant_id, CAST(date_trunc('month', {_parse('date_text')}) AS DATE) AS dt,
         {_nan('net_generation_mwh')} AS mwh, batch_id, row_num, loaded_at
  FROM plant_readings)
SELECT grid_id, plant_id, dt, mwh, batch_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_id, dt
                               ORDER BY loaded_at DESC, batch_id DESC, row_num DESC) AS rn
  FROM l WHERE dt IS NOT NULL) r
WHERE rn = 1"""

INCREMENTAL_BASELINE_REFRESH_SQL = f"""WITH {_LINES}
SELECT grid_id, CAST(date_trunc('month', dt) AS DATE) AS dt, sum(mwh) AS total_mwh,
       sum(mwh) FILTER (WHERE loaded_at < TIMESTAMPTZ '2020-01-01 00:00:00+00') AS previous_mwh,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00') AS new_lines
FROM lines WHERE dt IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00') > 0"""

UPLOAD_PREVIEW_SQL = """WITH d AS (SELECT DISTINCT * FROM plant_readings),
counts AS (SELECT batch_id, count(DISTINCT row_num) AS row_count FROM d GROUP BY batch_id)
SELECT d.batch_id, d.row_num, d.plant_id, d.source_file, d.date_text, d.net_generation_mwh,
       c.row_count
FROM d JOIN counts c USING (batch_id) WHERE d.row_num BETWEEN 1 AND 5"""

READING_QUALITY_PROFILE_SQL = f"""WITH raw AS (SELECT grid_id, count(*) AS n_rows FROM plant_readings
                                GROUP BY grid_id),
d AS (SELECT DISTINCT * FROM plant_readings)
SELECT d.grid_id, r.n_rows, count(*) AS n_lines, r.n_rows - count(*) AS n_repeated,
       count(*) FILTER (WHERE {_parse('d.date_text')} IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE d.net_generation_mwh IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(d.net_generation_mwh)) AS n_nan,
       count(*) FILTER (WHERE d.net_generation_mwh < 0) AS n_negative,
       count(DISTINCT d.batch_id) AS n_uploads
FROM d JOIN raw r USING (grid_id) GROUP BY d.grid_id, r.n_rows"""

REIMPORTED_MONTHS_SQL = f"""WITH {_LINES}
SELECT max(grid_id) AS grid_id, plant_id, CAST(date_trunc('month', dt) AS DATE) AS dt,
       count(DISTINCT batch_id) AS n_batches, count(DISTINCT mwh) AS n_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM lines WHERE dt IS NOT NULL GROUP BY plant_id, date_trunc('month', dt)
HAVING count(DISTINCT batch_id) >= 2"""

DISRUPTION_TIMELINE_SQL = """SELECT grid_id, dt, event_id, incident_type, baseline_mwh, simulated_mwh,
       disruption_pct AS disruption_frac
FROM disruption_results ORDER BY grid_id, dt, event_id"""

_DISRUPTED = "disruption_pct > 0 AND NOT isnan(disruption_pct)"

DISRUPTED_DATES_SQL = f"""SELECT grid_id, dt, count(*) AS n_events FROM disruption_results
WHERE {_DISRUPTED} GROUP BY grid_id, dt"""

DISRUPTION_WINDOWS_SQL = f"""SELECT grid_id, dt, CAST(dt - INTERVAL 15 DAY AS DATE) AS window_start,
       CAST(dt + INTERVAL 15 DAY AS DATE) AS window_end
FROM (SELECT DISTINCT grid_id, dt FROM disruption_results WHERE {_DISRUPTED}) d"""

_IMPACT = f"""impact AS (
  SELECT grid_id, lower({_strip('incident_type')}) AS incident_type,
         avg(disruption_pct) AS avg_disruption,
         coalesce(sum(baseline_mwh - simulated_mwh), 0.0) AS total_deviation_mwh,
         count(DISTINCT dt) AS event_count
  FROM disruption_results WHERE {_DISRUPTED} AND incident_type IS NOT NULL
  GROUP BY grid_id, lower({_strip('incident_type')}))"""

INCIDENT_IMPACT_SQL = f"""WITH {_IMPACT}
SELECT grid_id, incident_type, avg_disruption, avg_disruption * 100 AS avg_disruption_pct,
       total_deviation_mwh, abs(total_deviation_mwh) AS abs_loss_mwh, event_count
FROM impact ORDER BY total_deviation_mwh, incident_type"""

DISRUPTION_REPORT_SQL = f"""WITH {_IMPACT}
SELECT grid_id, incident_type, avg_disruption, total_deviation_mwh, event_count FROM impact"""

MATCH_DIGESTS_SQL = f"""SELECT r.request_id, u.username, u.role
FROM access_requests r JOIN user_registry u
  ON {_strip('r.username')} = u.username AND sha256(r.passphrase) = u.password_hash
WHERE r.passphrase IS NOT NULL AND {_strip('r.username')} <> ''"""

_PARSED_TOTALS = f"""parsed AS (
  SELECT grid_id, dt, total_mwh FROM (
    SELECT grid_id, {_parse('date_text')} AS dt, {_nan('total_generation_mwh')} AS total_mwh
    FROM baseline_totals) s WHERE dt IS NOT NULL)"""

BUILD_FEATURES_SQL = f"""WITH {_PARSED_TOTALS}
SELECT grid_id, dt, total_mwh AS target_mwh, CAST(year(dt) AS INT) AS year,
       CAST(month(dt) AS INT) AS month,
       lag(total_mwh, 1) OVER w AS lag_1, lag(total_mwh, 2) OVER w AS lag_2,
       lag(total_mwh, 12) OVER w AS lag_12
FROM parsed
WINDOW w AS (PARTITION BY grid_id ORDER BY dt, total_mwh ASC NULLS FIRST)"""

FUTURE_DATES_SQL = f"""WITH {_PARSED_TOTALS},
last AS (SELECT grid_id, date_trunc('month', max(dt)) AS l FROM parsed GROUP BY grid_id),
f AS (SELECT grid_id, CAST(l + to_months(CAST(unnest(range(1, 25)) AS INT)) AS DATE) AS dt FROM last)
SELECT grid_id, dt, CAST(year(dt) AS INT) AS year, CAST(month(dt) AS INT) AS month, 1 AS day FROM f"""

_AVP = """avp AS (SELECT grid_id, dt, total_generation_mwh AS actual_mwh,
              TRY_CAST(json_extract(TRY_CAST(prediction AS JSON), '$.output_feature_0') AS DOUBLE)
                AS predicted_mwh
              FROM scored_history)"""

ACTUAL_VS_PREDICTED_SQL = f"""WITH {_AVP}
SELECT grid_id, dt, actual_mwh, predicted_mwh FROM avp ORDER BY grid_id, dt"""

MODEL_METRICS_SQL = f"""WITH {_AVP},
m AS (SELECT grid_id,
             count(*) FILTER (WHERE actual_mwh IS NOT NULL AND predicted_mwh IS NOT NULL) AS n_both,
             avg(abs(actual_mwh - predicted_mwh)) AS mae,
             sum((actual_mwh - predicted_mwh) * (actual_mwh - predicted_mwh)) AS ss_res,
             avg(actual_mwh) AS mean_actual
      FROM avp GROUP BY grid_id),
t AS (SELECT a.grid_id, sum((a.actual_mwh - m.mean_actual) * (a.actual_mwh - m.mean_actual)) AS ss_tot
      FROM avp a JOIN m USING (grid_id) GROUP BY a.grid_id),
h AS (SELECT grid_id, count(*) AS horizon_months FROM forecast_points GROUP BY grid_id)
SELECT m.grid_id, m.n_both, CASE WHEN m.n_both > 0 THEN m.mae END AS mae,
       CASE WHEN m.n_both > 0 AND t.ss_tot <> 0 THEN 1 - m.ss_res / t.ss_tot END AS r2,
       coalesce(h.horizon_months, 0) AS horizon_months
FROM m JOIN t USING (grid_id) LEFT JOIN h USING (grid_id)"""

FORECAST_SERIES_SQL = """SELECT grid_id, dt, pred_mean AS predicted_mwh FROM forecast_points
ORDER BY grid_id, dt"""

HISTORY_WITH_FORECAST_SQL = f"""WITH {_HISTORY}
SELECT * FROM (
  SELECT grid_id, dt, total_mwh AS actual_mwh, CAST(NULL AS DOUBLE) AS predicted_mwh FROM history
  UNION ALL
  SELECT grid_id, dt, CAST(NULL AS DOUBLE), pred_mean FROM forecast_points) u
ORDER BY grid_id, dt"""

CSV_EXPORT_SQL = HISTORY_WITH_FORECAST_SQL

SCENARIO_CATALOG_SQL = f"""SELECT {_strip('scenario')} AS scenario, CAST(multiplier AS DOUBLE) AS multiplier
FROM scenarios"""

_CASES = f"""cases AS (SELECT DISTINCT outage_id, grid_id FROM outage_sets),
offline AS (SELECT DISTINCT o.outage_id, o.grid_id, o.plant_id, p.capacity_mw, p.lat, p.lng
            FROM outage_sets o JOIN plants p ON p.plant_id = o.plant_id AND p.grid_id = o.grid_id),
totals AS (SELECT c.outage_id, c.grid_id,
                  (SELECT count(*) FROM offline f WHERE f.outage_id = c.outage_id) AS plants_offline,
                  coalesce((SELECT sum(capacity_mw) FROM offline f WHERE f.outage_id = c.outage_id), 0.0)
                    AS mw_lost,
                  coalesce((SELECT sum(capacity_mw) FROM plants p WHERE p.grid_id = c.grid_id
                            AND p.plant_id NOT IN (SELECT plant_id FROM offline f
                                                   WHERE f.outage_id = c.outage_id)), 0.0)
                    AS mw_remaining
           FROM cases c),
survivors AS (SELECT c.outage_id, c.grid_id, p.plant_id, p.capacity_mw, c.mw_lost, c.mw_remaining
              FROM totals c JOIN plants p ON p.grid_id = c.grid_id
              WHERE p.plant_id NOT IN (SELECT plant_id FROM offline f WHERE f.outage_id = c.outage_id)),
scen AS ({SCENARIO_CATALOG_SQL}),
loads AS (SELECT s.outage_id, n.scenario, s.grid_id, s.plant_id, s.capacity_mw,
                 (s.capacity_mw + s.mw_lost * s.capacity_mw / s.mw_remaining) * n.multiplier
                   AS new_load_mw
          FROM survivors s CROSS JOIN scen n)"""

CAPACITY_TOTALS_SQL = f"""WITH {_CASES}
SELECT outage_id, grid_id, plants_offline, mw_lost, mw_remaining FROM totals"""

PLANT_STATUS_SQL = """SELECT c.outage_id, c.grid_id, p.plant_id,
       CASE WHEN EXISTS (SELECT 1 FROM outage_sets o WHERE o.outage_id = c.outage_id
                         AND o.plant_id = p.plant_id) THEN 'OFFLINE' ELSE 'Online' END AS status
FROM (SELECT DISTINCT outage_id, grid_id FROM outage_sets) c JOIN plants p ON p.grid_id = c.grid_id"""

OUTAGE_SURVIVORS_SQL = f"""WITH {_CASES}
SELECT outage_id, grid_id, plant_id, capacity_mw,
       capacity_mw / sum(capacity_mw) OVER (PARTITION BY outage_id) AS share
FROM survivors"""

REDISTRIBUTE_LOAD_SQL = f"""WITH {_CASES}
SELECT outage_id, scenario, grid_id, plant_id, capacity_mw, new_load_mw,
       new_load_mw / capacity_mw * 100 AS load_pct, {_band('round(new_load_mw / capacity_mw * 100, 9)')} AS band
FROM loads"""

_SUMMARY = f"""summary AS (
  SELECT t.outage_id, n.scenario, t.grid_id, t.plants_offline, t.mw_lost,
         coalesce((SELECT count(*) FROM loads l WHERE l.outage_id = t.outage_id
                   AND l.scenario = n.scenario
                   AND round(l.new_load_mw / l.capacity_mw * 100, 9) > 100), 0) AS overloaded,
         coalesce((SELECT count(*) FROM loads l WHERE l.outage_id = t.outage_id
                   AND l.scenario = n.scenario AND round(l.new_load_mw / l.capacity_mw * 100, 9) > 85
                   AND round(l.new_load_mw / l.capacity_mw * 100, 9) <= 100), 0) AS warning,
         CASE WHEN EXISTS (SELECT 1 FROM survivors s WHERE s.outage_id = t.outage_id)
              THEN 100 * n.multiplier * (t.mw_lost + t.mw_remaining) / t.mw_remaining END AS load_pct
  FROM totals t CROSS JOIN scen n)"""

OUTAGE_SUMMARY_SQL = f"""WITH {_CASES}, {_SUMMARY}
SELECT outage_id, scenario, grid_id, plants_offline, mw_lost, overloaded, warning FROM summary"""

_EDGES = """edges AS (SELECT DISTINCT * FROM grid_edges),
points AS (SELECT DISTINCT outage_id, grid_id, lat, lng FROM offline
           WHERE lat IS NOT NULL AND lng IS NOT NULL),
status AS (SELECT c.outage_id, e.edge_id, e.grid_id, e.kind, e.voltage,
                  EXISTS (SELECT 1 FROM points q WHERE q.outage_id = c.outage_id
                          AND ((q.lat = e.src_lat AND q.lng = e.src_lng)
                               OR (e.kind = 'line' AND q.lat = e.dst_lat AND q.lng = e.dst_lng)))
                    AS disabled
           FROM (SELECT DISTINCT outage_id, grid_id FROM outage_sets) c
           JOIN edges e ON e.grid_id = c.grid_id)"""

EDGE_STATUS_SQL = f"""WITH {_CASES}, {_EDGES}
SELECT outage_id, edge_id, grid_id, kind, voltage, disabled FROM status"""

_CLASS = "lower(replace(voltage, ' ', ''))"

_EDGE_COUNTS = f"""edge_counts AS (
  SELECT c.outage_id, c.grid_id,
    count(*) FILTER (WHERE s.kind = 'line' AND NOT s.disabled AND {_CLASS} = '345kv') AS active_345,
    count(*) FILTER (WHERE s.kind = 'line' AND NOT s.disabled AND {_CLASS} = '138kv') AS active_138,
    count(*) FILTER (WHERE s.kind = 'line' AND NOT s.disabled
                     AND ({_CLASS} IS NULL OR {_CLASS} NOT IN ('345kv', '138kv'))) AS active_other,
    count(*) FILTER (WHERE s.kind = 'line' AND s.disabled) AS disabled_lines,
    count(*) FILTER (WHERE s.kind = 'feeder' AND NOT s.disabled) AS active_feeders,
    count(*) FILTER (WHERE s.kind = 'feeder' AND s.disabled) AS disabled_feeders
  FROM (SELECT DISTINCT outage_id, grid_id FROM outage_sets) c
  LEFT JOIN status s ON s.outage_id = c.outage_id
  GROUP BY c.outage_id, c.grid_id)"""

EDGE_CLASS_COUNTS_SQL = f"""WITH {_CASES}, {_EDGES}, {_EDGE_COUNTS}
SELECT * FROM edge_counts"""

OUTAGE_REPORT_SQL = f"""WITH {_CASES}, {_SUMMARY}, {_EDGES}, {_EDGE_COUNTS}
SELECT s.outage_id, s.scenario, s.grid_id, s.plants_offline, s.mw_lost, s.load_pct,
       s.overloaded, s.warning, e.disabled_lines, e.disabled_feeders
FROM summary s JOIN edge_counts e USING (outage_id)"""

N_MINUS_1_SWEEP_SQL = f"""WITH g AS (SELECT grid_id, count(*) AS n, sum(capacity_mw) AS total
           FROM plants GROUP BY grid_id HAVING count(*) >= 2),
scen AS ({SCENARIO_CATALOG_SQL}),
r AS (SELECT p.grid_id, p.plant_id, s.scenario, g.n - 1 AS survivors,
             round(100 * s.multiplier * g.total / (g.total - p.capacity_mw), 9) AS load_pct
      FROM plants p JOIN g USING (grid_id) CROSS JOIN scen s)
SELECT grid_id, plant_id, scenario, survivors, load_pct, {_band('load_pct')} AS band,
       CASE WHEN load_pct > 100 THEN survivors ELSE 0 END AS overloaded
FROM r"""

GRID_CAPACITY_SQL = """SELECT grid_id, count(*) AS n_plants, sum(capacity_mw) AS total_mw,
       max(capacity_mw) AS largest_mw,
       CASE WHEN count(*) > 1 THEN 100 * sum(capacity_mw) / (sum(capacity_mw) - max(capacity_mw))
       END AS worst_single_pct
FROM plants GROUP BY grid_id"""

PLANT_CAPACITY_FACTOR_SQL = f"""WITH cur AS ({MERGE_READINGS_SQL}),
m AS (SELECT c.grid_id, c.plant_id, CAST(year(c.dt) AS INT) AS year, c.mwh, p.capacity_mw,
             24 * day(last_day(c.dt)) AS hours
      FROM cur c JOIN plants p USING (plant_id) WHERE c.mwh IS NOT NULL)
SELECT max(grid_id) AS grid_id, plant_id, year, max(capacity_mw) AS capacity_mw,
       count(*) AS n_months, sum(mwh) AS total_mwh, CAST(sum(hours) AS BIGINT) AS hours,
       sum(mwh) / sum(capacity_mw * hours) AS capacity_factor,
       count(*) FILTER (WHERE mwh > capacity_mw * hours) AS n_over_capacity
FROM m GROUP BY plant_id, year"""

GRID_OUTAGE_EXPOSURE_SQL = f"""WITH s AS ({N_MINUS_1_SWEEP_SQL})
SELECT grid_id, scenario, count(*) AS n_plants,
       count(*) FILTER (WHERE band = 'overloaded') AS n_overloading,
       count(*) FILTER (WHERE band = 'warning') AS n_warning,
       count(*) FILTER (WHERE band = 'overloaded') / count(*) AS share_overloading,
       max(load_pct) AS worst_load_pct
FROM s GROUP BY grid_id, scenario"""

IMPLAUSIBLE_READINGS_SQL = f"""WITH {_LINES},
c AS (SELECT l.grid_id, l.plant_id, l.batch_id, l.row_num, l.source_file, l.dt, l.mwh,
             p.capacity_mw * day(last_day(l.dt)) * 24 AS ceiling_mwh
      FROM lines l JOIN plants p USING (plant_id)
      WHERE l.dt IS NOT NULL AND l.mwh IS NOT NULL)
SELECT *, mwh / ceiling_mwh AS ratio FROM c WHERE mwh > ceiling_mwh"""

DISRUPTION_RECOVERY_SQL = f"""WITH {_HISTORY},
monthly AS (SELECT grid_id, CAST(date_trunc('month', dt) AS DATE) AS m, sum(total_mwh) AS total
            FROM history GROUP BY ALL),
ev AS (SELECT grid_id, CAST(date_trunc('month', dt) AS DATE) AS m,
              lower({_strip('incident_type')}) AS incident_type
       FROM disruption_results WHERE {_DISRUPTED} AND incident_type IS NOT NULL),
pre AS (SELECT e.grid_id, e.m,
               (SELECT h.total FROM monthly h WHERE h.grid_id = e.grid_id AND h.m < e.m
                ORDER BY h.m DESC LIMIT 1) AS pre
        FROM (SELECT DISTINCT grid_id, m FROM ev) e),
rec AS (SELECT p.grid_id, p.m, p.pre,
               CAST(date_diff('month', p.m, (SELECT min(h.m) FROM monthly h
                    WHERE h.grid_id = p.grid_id AND h.m > p.m AND h.total >= p.pre)) AS INT)
                 AS months_to_recover
        FROM pre p)
SELECT ev.grid_id, ev.incident_type, count(*) AS n_events,
       count(*) FILTER (WHERE rec.pre IS NOT NULL) AS n_measured,
       count(rec.months_to_recover) AS n_recovered,
       avg(rec.months_to_recover) AS avg_months_to_recover,
       max(rec.months_to_recover) AS max_months_to_recover
FROM ev JOIN rec USING (grid_id, m) GROUP BY ev.grid_id, ev.incident_type"""

MISSING_PLANT_MONTHS_SQL = f"""WITH {_LINES},
months AS (SELECT DISTINCT plant_id, CAST(date_trunc('month', dt) AS DATE) AS dt FROM lines
           WHERE dt IS NOT NULL AND mwh IS NOT NULL),
span AS (SELECT l.plant_id, max(l.grid_id) AS grid_id, min(m.dt) AS first, max(m.dt) AS last
         FROM months m JOIN (SELECT DISTINCT plant_id, grid_id FROM lines
                             WHERE dt IS NOT NULL AND mwh IS NOT NULL) l USING (plant_id)
         GROUP BY l.plant_id),
every AS (SELECT grid_id, plant_id,
                 CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS dt
          FROM span)
SELECT e.grid_id, e.plant_id, e.dt FROM every e
WHERE NOT EXISTS (SELECT 1 FROM months m WHERE m.plant_id = e.plant_id AND m.dt = e.dt)"""

_HOURS = """hours AS (
  SELECT plant_id, hour_start, mwh FROM (
    SELECT plant_id, hour_start, output_mwh AS mwh,
           row_number() OVER (PARTITION BY plant_id, hour_start ORDER BY received_at DESC) AS k
    FROM (SELECT DISTINCT plant_id, hour_start, received_at, output_mwh FROM hourly_output))
  WHERE k = 1 AND mwh IS NOT NULL AND NOT isnan(mwh))"""

PLANT_DAILY_OUTPUT_SQL = f"""WITH {_HOURS}
SELECT p.grid_id, h.plant_id, CAST(h.hour_start AS DATE) AS day, count(*), sum(mwh), max(mwh),
       min(struct_pack(v := -mwh, t := h.hour_start)).t,
       CASE WHEN any_value(p.capacity_mw) <> 0 THEN sum(mwh) / (any_value(p.capacity_mw) * count(*)) END
FROM hours h LEFT JOIN plants p USING (plant_id) GROUP BY p.grid_id, h.plant_id, day"""

STREAM_GRID_OUTPUT_SQL = f"""WITH {_HOURS}
SELECT grid_id, hour_start, sum(mwh), count(*) FROM hours JOIN plants USING (plant_id) GROUP BY grid_id, hour_start"""

GRID_PEAK_HOURS_SQL = f"""WITH {_HOURS},
totals AS (SELECT grid_id, hour_start, sum(mwh) AS total, count(*) AS n
           FROM hours JOIN plants USING (plant_id) GROUP BY grid_id, hour_start),
ranked AS (SELECT *, CAST(date_trunc('month', hour_start) AS DATE) AS month,
                  row_number() OVER (PARTITION BY grid_id, date_trunc('month', hour_start)
                                     ORDER BY round(total, 6) DESC, hour_start) AS k FROM totals),
means AS (SELECT grid_id, month, avg(total) AS mean FROM ranked GROUP BY grid_id, month)
SELECT grid_id, month, hour_start, total, n, mean, CASE WHEN total > 0 THEN mean / total END
FROM ranked JOIN means USING (grid_id, month) WHERE k = 1"""

FORECAST_ADEQUACY_SQL = """
WITH g AS (SELECT grid_id, sum(capacity_mw) - max(capacity_mw) AS mw FROM plants GROUP BY grid_id),
f AS (SELECT grid_id, dt, CASE WHEN NOT isnan(pred_mean) THEN pred_mean END AS p,
             mw * 24 * day(last_day(dt)) AS a FROM forecast_points JOIN g USING (grid_id))
SELECT grid_id, dt, p, a, CASE WHEN a <> 0 THEN 100 * p / a END,
       CASE WHEN p > a THEN 'overloaded' WHEN p > 0.85 * a THEN 'warning' WHEN p IS NOT NULL THEN 'normal' END FROM f"""

DISRUPTION_FORECAST_ERROR_SQL = f"""WITH {_AVP},
rows AS (SELECT grid_id, dt, abs(actual_mwh - predicted_mwh) AS e FROM avp
         WHERE actual_mwh IS NOT NULL AND predicted_mwh IS NOT NULL AND NOT isnan(actual_mwh) AND NOT isnan(predicted_mwh)),
marked AS (SELECT *, EXISTS (SELECT 1 FROM disruption_results d WHERE d.grid_id = rows.grid_id AND d.disruption_pct > 0
             AND NOT isnan(d.disruption_pct) AND abs(date_diff('day', d.dt, rows.dt)) <= 15) AS near FROM rows)
SELECT grid_id, count(*) FILTER (near), avg(e) FILTER (near), count(*) FILTER (NOT near), avg(e) FILTER (NOT near)
FROM marked GROUP BY grid_id"""

# Query name -> reference SQL, for the queries whose result is exact.
REFERENCE_SQL: dict[str, str] = {
    "baseline_series": BASELINE_SERIES_SQL,
    "generation_summary": GENERATION_SUMMARY_SQL,
    "yearly_totals": YEARLY_TOTALS_SQL,
    "yoy_growth": YOY_GROWTH_SQL,
    "monthly_profile": MONTHLY_PROFILE_SQL,
    "peak_month": PEAK_MONTH_SQL,
    "generation_report": GENERATION_REPORT_SQL,
    "latest_reading": LATEST_READING_SQL,
    "stream_latest_reading": LATEST_READING_SQL,
    "plant_snapshot": PLANT_SNAPSHOT_SQL,
    "plant_pivot": PLANT_PIVOT_SQL,
    "plant_yearly_totals": PLANT_YEARLY_TOTALS_SQL,
    "rollup_baseline": ROLLUP_BASELINE_SQL,
    "stream_monthly_totals": ROLLUP_BASELINE_SQL,
    "reconcile_baseline": RECONCILE_BASELINE_SQL,
    "stack_plants": STACK_PLANTS_SQL,
    "parse_reading_dates": PARSE_READING_DATES_SQL,
    "import_plant_readings": IMPORT_PLANT_READINGS_SQL,
    "stream_import_readings": IMPORT_PLANT_READINGS_SQL,
    "quarantine_bad_readings": QUARANTINE_BAD_READINGS_SQL,
    "merge_readings": MERGE_READINGS_SQL,
    "incremental_baseline_refresh": INCREMENTAL_BASELINE_REFRESH_SQL,
    "upload_preview": UPLOAD_PREVIEW_SQL,
    "reading_quality_profile": READING_QUALITY_PROFILE_SQL,
    "reimported_months": REIMPORTED_MONTHS_SQL,
    "disruption_timeline": DISRUPTION_TIMELINE_SQL,
    "disrupted_dates": DISRUPTED_DATES_SQL,
    "disruption_windows": DISRUPTION_WINDOWS_SQL,
    "incident_impact": INCIDENT_IMPACT_SQL,
    "disruption_report": DISRUPTION_REPORT_SQL,
    "match_digests": MATCH_DIGESTS_SQL,
    "build_features": BUILD_FEATURES_SQL,
    "future_dates": FUTURE_DATES_SQL,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED_SQL,
    "model_metrics": MODEL_METRICS_SQL,
    "forecast_series": FORECAST_SERIES_SQL,
    "history_with_forecast": HISTORY_WITH_FORECAST_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "outage_report": OUTAGE_REPORT_SQL,
    "plant_capacity_factor": PLANT_CAPACITY_FACTOR_SQL,
    "implausible_readings": IMPLAUSIBLE_READINGS_SQL,
    "disruption_recovery": DISRUPTION_RECOVERY_SQL,
    "plant_daily_output": PLANT_DAILY_OUTPUT_SQL,
    "grid_peak_hours": GRID_PEAK_HOURS_SQL,
    "stream_grid_output": STREAM_GRID_OUTPUT_SQL,
    "disruption_forecast_error": DISRUPTION_FORECAST_ERROR_SQL,
    "missing_plant_months": MISSING_PLANT_MONTHS_SQL,
}
