"""Independent DuckDB SQL for the queries in ``plateqc.plans.tables``.

Each constant is one SELECT over the workload tables registered as views under
their own names (``measurements``, ``channel_specs``, ``landed_files``,
``lot_results``, ``study_readings``, ``report_requests``). They restate what
each query returns in plain SQL, so tests can compare the Spark plans with a
second, separately written implementation.
"""

from __future__ import annotations

# Shared building blocks of the processor queries.
_SPECS = """
spec AS (
  SELECT spot_id_and_channel AS channel, analyte AS spec_analyte,
         well_performance_result_type = 'pass/fail' AS spec_gating,
         well_performance_logical_operator AS op,
         CAST(regexp_replace(trim(well_performance_specification_value), '%$', '') AS DOUBLE) AS lim
  FROM channel_specs),
rollup AS (
  SELECT max(sensor_performance_logical_operator) AS sp_op,
         max(CAST(regexp_replace(trim(sensor_performance_specification_value), '%$', '') AS DOUBLE)) AS sp_lim,
         max(batch_performance_logical_operator) AS bp_op,
         max(CAST(regexp_replace(trim(batch_performance_specification_value), '%$', '') AS DOUBLE)) AS bp_lim,
         max(sensor_uniformity_cv_logical_operator) AS cv_op,
         max(CAST(regexp_replace(trim(sensor_uniformity_cv_specification_value), '%$', '') AS DOUBLE)) AS cv_lim,
         max(batch_uniformity_logical_operator) AS bu_op,
         max(CAST(regexp_replace(trim(batch_uniformity_specification_value), '%$', '') AS DOUBLE)) AS bu_lim
  FROM channel_specs)"""

_ROWS = """
m AS (
  SELECT *, regexp_replace(SpotID, '[.0]+$', '') || CASE WHEN spot_type = 'leak_spot' THEN ' LD' ELSE '' END AS ch_base,
         (SpotID IS NOT NULL AND SpotID NOT IN ('-1', '-2')) AND coalesce(img_type = 'incubation', false)
         AND run_name IS NOT NULL AND frame IS NOT NULL AND batch_id IS NOT NULL AND batch IS NOT NULL AS analysed
  FROM measurements),
quarantine AS (
  SELECT DISTINCT source_file, 'sentinel' AS reason FROM m
   WHERE G_diff = -1000000 OR R_diff = -1000000 OR G_diff_perc = -1000000 OR R_diff_perc = -1000000
  UNION SELECT DISTINCT source_file, 'unknown_analyte' FROM m
   WHERE analysed AND (analyte IS NULL OR analyte NOT IN (SELECT spec_analyte FROM spec WHERE spec_analyte IS NOT NULL))
  UNION SELECT DISTINCT source_file, 'unknown_channel' FROM m
   WHERE analysed AND (ch_base IS NULL OR ch_base || ' G' NOT IN (SELECT channel FROM spec)
                       OR ch_base || ' R' NOT IN (SELECT channel FROM spec))
  UNION SELECT DISTINCT source_file, 'missing_run_num' FROM m WHERE analysed AND run_num IS NULL
  UNION SELECT source_file, 'batch_letter_conflict' FROM m WHERE analysed
   GROUP BY source_file, batch_id HAVING count(DISTINCT batch) > 1),
bad AS (SELECT DISTINCT source_file FROM quarantine),
an AS (SELECT * FROM m WHERE analysed AND source_file NOT IN (SELECT source_file FROM bad)),
raw AS (
  SELECT source_file, batch_id, run_name, frame, Well AS well, row_ord, spot_type, ch_base || ' G' AS channel,
         CASE WHEN isnan(G_diff_perc) THEN NULL ELSE G_diff_perc END AS value,
         CASE WHEN isnan(Gc) THEN NULL ELSE Gc END AS intensity FROM an
  UNION ALL
  SELECT source_file, batch_id, run_name, frame, Well, row_ord, spot_type, ch_base || ' R',
         CASE WHEN isnan(R_diff_perc) THEN NULL ELSE R_diff_perc END,
         CASE WHEN isnan(Rc) THEN NULL ELSE Rc END FROM an),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, batch_id, run_name, frame, well, channel
                                 ORDER BY row_ord DESC, value DESC NULLS LAST, intensity DESC NULLS LAST) AS rn
    FROM raw) WHERE rn = 1),
wellfirst AS (
  SELECT source_file, batch_id, run_name, frame, well, first(spot_type ORDER BY row_ord) AS spot_type
  FROM raw GROUP BY ALL),
sensorfirst AS (
  SELECT source_file, batch_id, run_name, frame,
         first(analyte ORDER BY row_ord) AS sensor_analyte, first(run_date ORDER BY row_ord) AS run_date,
         first(sensor_print_date ORDER BY row_ord) AS sensor_print_date, first(run_num ORDER BY row_ord) AS run_num
  FROM an GROUP BY ALL),
clean AS (
  SELECT d.source_file, d.batch_id, d.run_name, d.frame, d.well, w.spot_type, d.channel, s.sensor_analyte,
         d.value, d.intensity,
         coalesce(sp.spec_analyte = s.sensor_analyte, false) AS mapped,
         coalesce(sp.spec_analyte = s.sensor_analyte, false) AND coalesce(sp.spec_gating, false) AS gating,
         CASE WHEN coalesce(sp.spec_analyte = s.sensor_analyte, false) AND coalesce(sp.spec_gating, false)
              THEN coalesce(CASE WHEN sp.op = '<' THEN d.value < sp.lim WHEN sp.op = '>' THEN d.value > sp.lim END, false)
         END AS passes
  FROM dedup d
  JOIN wellfirst w USING (source_file, batch_id, run_name, frame, well)
  JOIN sensorfirst s USING (source_file, batch_id, run_name, frame)
  LEFT JOIN spec sp ON sp.channel = d.channel),
wells AS (
  SELECT source_file, batch_id, run_name, frame, well, min(spot_type) AS spot_type,
         count(*) AS gating_readings, bool_and(coalesce(passes, false)) AS passes
  FROM clean WHERE gating GROUP BY ALL),
catalog AS (
  SELECT source_file, batch_id, run_name, frame, run_date, sensor_print_date, sensor_analyte AS analyte, run_num,
         sensor_analyte || '_' || CAST(row_number() OVER (PARTITION BY source_file, batch_id, sensor_analyte
                                                          ORDER BY run_name, frame) AS VARCHAR) AS sensor_num
  FROM sensorfirst),
well_counts AS (
  SELECT source_file, batch_id, run_name, frame,
         count(*) FILTER (WHERE spot_type = 'well_spot') AS rw,
         count(*) FILTER (WHERE spot_type = 'well_spot' AND passes) AS rp,
         count(*) FILTER (WHERE spot_type <> 'well_spot') AS lw,
         count(*) FILTER (WHERE spot_type <> 'well_spot' AND passes) AS lp
  FROM wells GROUP BY ALL),
perf0 AS (
  SELECT c.source_file, c.batch_id, c.run_name, c.frame,
         round_even(CASE WHEN coalesce(rw, 0) > 0 THEN 100.0::DOUBLE * rp / rw ELSE 0.0::DOUBLE END * 10000, 0) / 10000
           AS regular_rate,
         CASE WHEN coalesce(lw, 0) > 0 THEN round_even(100.0::DOUBLE * lp / lw * 10000, 0) / 10000 END AS leak_rate
  FROM catalog c LEFT JOIN well_counts w USING (source_file, batch_id, run_name, frame)),
perf AS (
  SELECT p.*,
         coalesce(CASE WHEN r.sp_op = '<' THEN regular_rate < r.sp_lim ELSE regular_rate > r.sp_lim END, false)
           AS regular_pass,
         CASE WHEN leak_rate IS NOT NULL
              THEN coalesce(CASE WHEN r.sp_op = '<' THEN leak_rate < r.sp_lim ELSE leak_rate > r.sp_lim END, false)
         END AS leak_pass
  FROM perf0 p, rollup r),
cv0 AS (
  SELECT source_file, batch_id, run_name, frame, channel, bool_and(gating) AS gating,
         CASE WHEN count(intensity) = count(*) THEN
           round_even(CASE WHEN avg(intensity) = 0 THEN 0.0::DOUBLE
                           ELSE 100.0::DOUBLE * stddev_pop(intensity) / avg(intensity) END * 10000, 0) / 10000
         END AS cv
  FROM clean WHERE mapped AND channel NOT LIKE '% LD %' GROUP BY ALL),
cv AS (
  SELECT c.*, coalesce(CASE WHEN r.cv_op = '<' THEN cv < r.cv_lim ELSE cv > r.cv_lim END, false) AS cv_pass
  FROM cv0 c, rollup r),
uniform AS (
  SELECT source_file, batch_id, run_name, frame, bool_and(cv_pass) AS uniform,
         list_sort(list(channel) FILTER (WHERE NOT cv_pass)) AS failed
  FROM cv WHERE gating GROUP BY ALL),
sensors AS (
  SELECT p.*, p.regular_pass AND coalesce(p.leak_pass, true) AS sensor_pass, c.analyte, c.sensor_num,
         coalesce(u.uniform, true) AS uniform, coalesce(u.failed, []) AS failed
  FROM perf p JOIN catalog c USING (source_file, batch_id, run_name, frame)
  LEFT JOIN uniform u USING (source_file, batch_id, run_name, frame)),
members AS (
  SELECT source_file, batch_id, max(batch) AS batch FROM m
  WHERE (SpotID IS NOT NULL AND SpotID NOT IN ('-1', '-2')) AND batch_id IS NOT NULL AND batch IS NOT NULL
    AND source_file NOT IN (SELECT source_file FROM bad)
  GROUP BY ALL),
batch_counts AS (
  SELECT b.source_file, b.batch_id, b.batch, count(s.run_name) AS sensors,
         count(s.run_name) FILTER (WHERE s.analyte = 'SO2') AS so2_sensors,
         count(s.run_name) FILTER (WHERE s.analyte = 'NH3') AS nh3_sensors,
         count(s.run_name) FILTER (WHERE s.sensor_pass) AS passing,
         count(s.run_name) FILTER (WHERE s.uniform) AS uniform
  FROM members b LEFT JOIN sensors s USING (source_file, batch_id) GROUP BY ALL),
batches AS (
  SELECT b.*,
         round_even(CASE WHEN sensors > 0 THEN 100.0::DOUBLE * passing / sensors ELSE 0.0::DOUBLE END * 10000, 0) / 10000
           AS perf_rate,
         round_even(CASE WHEN sensors > 0 THEN 100.0::DOUBLE * uniform / sensors ELSE 0.0::DOUBLE END * 10000, 0) / 10000
           AS unif_rate
  FROM batch_counts b),
judged AS (
  SELECT b.*,
         coalesce(CASE WHEN r.bp_op = '<' THEN perf_rate < r.bp_lim ELSE perf_rate > r.bp_lim END, false) AS perf_pass,
         coalesce(CASE WHEN r.bu_op = '<' THEN unif_rate < r.bu_lim ELSE unif_rate > r.bu_lim END, false) AS unif_pass
  FROM batches b, rollup r),
release AS (
  SELECT *, CASE WHEN perf_pass AND unif_pass THEN 'PASS' ELSE 'FAIL' END AS disposition FROM judged)"""

PROCESSOR_CTES = "WITH" + _SPECS + "," + _ROWS + "\n"

FILE_QUARANTINE_SQL = PROCESSOR_CTES + "SELECT source_file, reason FROM quarantine"

CLEAN_READINGS_SQL = PROCESSOR_CTES + """SELECT source_file, batch_id, run_name, frame, well, spot_type, channel,
  sensor_analyte, value, intensity, mapped, gating, passes FROM clean"""

WELL_VERDICTS_SQL = PROCESSOR_CTES + "SELECT * FROM wells"

SENSOR_CATALOG_SQL = PROCESSOR_CTES + "SELECT * FROM catalog"

SENSOR_PERFORMANCE_SQL = PROCESSOR_CTES + """SELECT source_file, batch_id, run_name, frame, regular_rate,
  regular_pass, leak_rate, leak_pass, regular_pass AND coalesce(leak_pass, true) AS sensor_pass FROM perf"""

SENSOR_UNIFORMITY_SQL = PROCESSOR_CTES + "SELECT source_file, batch_id, run_name, frame, channel, gating, cv, cv_pass FROM cv"

SENSOR_CHANNEL_MEANS_SQL = PROCESSOR_CTES + """SELECT source_file, batch_id, run_name, frame, channel,
  CASE WHEN count(value) = count(*) THEN round_even(avg(value) * 10000, 0) / 10000 END AS mean_value
FROM clean WHERE mapped GROUP BY ALL"""

_CENTRE = """(CASE WHEN channel LIKE '% LD %'
       THEN well IN ('C5,C6,D5,D6', 'D5,D6,E5,E6', 'C6,C7,D6,D7', 'D6,D7,E6,E7')
       ELSE well IN ('D6', 'D7', 'E6', 'E7') END)"""

SENSOR_CENTRE_MEANS_SQL = PROCESSOR_CTES + f"""SELECT source_file, batch_id, run_name, frame, channel,
  CASE WHEN count(value) = count(*) THEN round_even(avg(value) * 10000, 0) / 10000 END AS centre_mean
FROM clean WHERE {_CENTRE} AND (mapped OR channel IN ('51.9 LD G', '51.9 LD R')) GROUP BY ALL"""

SENSOR_VERDICT_SUMMARY_SQL = PROCESSOR_CTES + """SELECT source_file, batch_id, run_name, frame, sensor_num,
  regular_rate, leak_rate, sensor_pass, uniform, failed AS failed_cv_channels,
  CASE WHEN sensor_pass AND uniform THEN 'PASS' ELSE 'FAIL' END AS verdict FROM sensors"""

BATCH_CATALOG_SQL = PROCESSOR_CTES + "SELECT source_file, batch_id, batch, sensors, so2_sensors, nh3_sensors FROM batch_counts"

BATCH_PERFORMANCE_SQL = PROCESSOR_CTES + "SELECT source_file, batch_id, sensors, passing, perf_rate, perf_pass FROM judged"

BATCH_UNIFORMITY_SQL = PROCESSOR_CTES + "SELECT source_file, batch_id, sensors, uniform, unif_rate, unif_pass FROM judged"

BATCH_RELEASE_RUN_SQL = PROCESSOR_CTES + """SELECT source_file, batch_id, perf_rate, unif_rate, perf_pass, unif_pass,
  disposition FROM release"""

BATCH_DISPOSITION_SQL = PROCESSOR_CTES + """SELECT source_file, batch_id, disposition,
  CASE WHEN perf_pass AND unif_pass THEN NULL WHEN NOT perf_pass AND NOT unif_pass THEN 'both'
       WHEN NOT perf_pass THEN 'performance' ELSE 'uniformity' END AS failed_on FROM release"""

BATCH_CENTRE_MEANS_SQL = PROCESSOR_CTES + f""", centre AS (
  SELECT source_file, batch_id, channel, count(*) AS n, count(value) AS nv, avg(value) AS mean
  FROM clean WHERE gating AND {_CENTRE} GROUP BY ALL),
grid AS (SELECT b.source_file, b.batch_id, s.channel FROM members b, spec s WHERE s.spec_gating)
SELECT g.source_file, g.batch_id, g.channel, coalesce(c.n, 0) AS readings,
  CASE WHEN c.n > 0 AND c.nv = c.n THEN round_even(c.mean * 10000, 0) / 10000 END AS centre_mean
FROM grid g LEFT JOIN centre c USING (source_file, batch_id, channel)"""

SENTINEL_REPORT_SQL = """WITH hits AS (
  SELECT source_file, batch_id, analyte, run_num, frame, count(*) AS rows FROM measurements
  WHERE G_diff = -1000000 OR R_diff = -1000000 OR G_diff_perc = -1000000 OR R_diff_perc = -1000000
  GROUP BY ALL)
SELECT source_file, row_number() OVER (PARTITION BY source_file
  ORDER BY batch_id NULLS FIRST, analyte NULLS FIRST, run_num NULLS FIRST, frame NULLS FIRST) AS n,
  batch_id, analyte, run_num, frame, rows FROM hits"""

CHANNEL_NAMES_SQL = """WITH p AS (
  SELECT DISTINCT SpotID AS spot_id, spot_type FROM measurements
  WHERE SpotID IS NOT NULL AND SpotID NOT IN ('-1', '-2') AND spot_type IS NOT NULL),
n AS (SELECT spot_id, spot_type,
  regexp_replace(spot_id, '[.0]+$', '') || CASE WHEN spot_type = 'leak_spot' THEN ' LD' ELSE '' END AS b FROM p)
SELECT spot_id, spot_type, b || ' G' AS green, b || ' R' AS red,
  (b || ' G') IN (SELECT spot_id_and_channel FROM channel_specs)
  AND (b || ' R') IN (SELECT spot_id_and_channel FROM channel_specs) AS known
FROM n"""

BATCH_SYSTEM_DECODE_SQL = """WITH ids AS (
  SELECT batch_id FROM measurements WHERE batch_id IS NOT NULL
  UNION SELECT batch_id FROM study_readings WHERE batch_id IS NOT NULL)
SELECT batch_id,
  CASE WHEN length(batch_id) < 9 THEN batch_id
       ELSE substr(batch_id, 1, 8) || translate(substr(batch_id, 9, 1), 'JKLMNSTUVW', 'ABCDEABCDE') END AS true_batch,
  CASE WHEN substr(batch_id, 9, 1) IN ('A', 'B', 'C', 'D', 'E') THEN 'Stonehenge'
       WHEN substr(batch_id, 9, 1) IN ('J', 'K', 'L', 'M', 'N') THEN 'Colosseum'
       WHEN substr(batch_id, 9, 1) IN ('S', 'T', 'U', 'V', 'W') THEN 'Acropolis'
       ELSE '' END AS system
FROM ids"""

PARSED_SPECS_SQL = """SELECT spot_id_and_channel AS channel, analyte,
  well_performance_result_type = 'pass/fail' AS gating, well_performance_logical_operator AS op,
  CAST(regexp_replace(trim(well_performance_specification_value), '%$', '') AS DOUBLE) AS "limit",
  well_performance_specification_value AS limit_text,
  spot_id_and_channel NOT LIKE '% LD %' AS cv_eligible
FROM channel_specs"""

ROLLUP_LIMITS_SQL = """SELECT * FROM (
  SELECT 'Sensor Performance' AS level, max(sensor_performance_logical_operator) AS op,
         max(CAST(replace(sensor_performance_specification_value, '%', '') AS DOUBLE)) AS "limit" FROM channel_specs
  UNION ALL SELECT 'Batch Performance', max(batch_performance_logical_operator),
         max(CAST(replace(batch_performance_specification_value, '%', '') AS DOUBLE)) FROM channel_specs
  UNION ALL SELECT 'Sensor Uniformity CV', max(sensor_uniformity_cv_logical_operator),
         max(CAST(replace(sensor_uniformity_cv_specification_value, '%', '') AS DOUBLE)) FROM channel_specs
  UNION ALL SELECT 'Batch Uniformity', max(batch_uniformity_logical_operator),
         max(CAST(replace(batch_uniformity_specification_value, '%', '') AS DOUBLE)) FROM channel_specs)"""

ANALYTE_CHANNELS_SQL = """SELECT analyte,
  list_sort(list(DISTINCT spot_id_and_channel)) AS channels,
  coalesce(list_sort(list(DISTINCT spot_id_and_channel) FILTER (WHERE well_performance_result_type = 'pass/fail')), [])
    AS gating_channels,
  coalesce(list_sort(list(DISTINCT spot_id_and_channel) FILTER (WHERE well_performance_result_type = 'reference')), [])
    AS informational_channels
FROM channel_specs WHERE analyte IS NOT NULL GROUP BY analyte"""

SPEC_LABELS_SQL = """SELECT spot_id_and_channel AS channel,
  well_performance_logical_operator || ' ' || well_performance_specification_value AS well_label,
  sensor_performance_specification_value || ' of wells pass' AS sensor_label,
  batch_performance_specification_value || ' of sensors' AS batch_label,
  sensor_uniformity_cv_specification_value || ' (CV of Gci)' AS cv_label
FROM channel_specs"""

# Landing tree

MEASUREMENT_FILE_DISCOVERY_SQL = """SELECT file_id, path, root, area, arrived_at FROM landed_files
WHERE path LIKE '%\\_proc.csv' ESCAPE '\\'"""

ARCHIVE_FILE_TAGS_SQL = """SELECT file_id, path,
  CASE WHEN substr(path, length('/mnt/plates/z_archive/') + 1) LIKE '%/%'
       THEN split_part(substr(path, length('/mnt/plates/z_archive/') + 1), '/', 1) ELSE 'unknown' END AS tag,
  lower(regexp_extract(path, '[^/]*$')) LIKE '%summary%' AS skipped
FROM landed_files WHERE root = 'z_archive' AND path LIKE '%\\_proc.csv' ESCAPE '\\'"""

RESULTS_DESTINATION_SQL = """SELECT file_id, path,
  CASE WHEN regexp_matches(regexp_extract(path, '^(.*)/[^/]*$', 1), '(?i)_results(/|$)')
       THEN regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '(?i)^(.*_results)(/|$)', 1)
       ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS destination
FROM landed_files WHERE path LIKE '%\\_proc.csv' ESCAPE '\\'"""

FILE_INVENTORY_RECONCILE_SQL = """WITH l AS (
  SELECT path, max(data_rows) AS rows_listed FROM landed_files WHERE path LIKE '%\\_proc.csv' ESCAPE '\\' GROUP BY path),
r AS (SELECT source_file AS path, count(*) AS rows_read FROM measurements GROUP BY ALL)
SELECT coalesce(l.path, r.path) AS path, l.path IS NOT NULL AS listed, coalesce(r.rows_read, 0) AS rows_read,
  l.rows_listed,
  CASE WHEN l.path IS NULL THEN 'unlisted' WHEN coalesce(r.rows_read, 0) = 0 THEN 'empty'
       WHEN l.rows_listed IS NOT NULL AND l.rows_listed <> coalesce(r.rows_read, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM l FULL OUTER JOIN r ON l.path = r.path"""

LATE_FILES_SQL = """WITH f AS (
  SELECT source_file, min(arrived_at) AS arrival,
         min(CASE WHEN regexp_matches(run_date, '^[0-9]{8}$') THEN CAST(try_strptime(run_date, '%Y%m%d') AS DATE) END)
           AS run_day
  FROM measurements GROUP BY source_file)
SELECT source_file, run_day, arrival,
  (epoch_us(arrival) - epoch_us(CAST(run_day AS TIMESTAMP))) / 86400e6 AS delay_days
FROM f WHERE run_day IS NOT NULL
  AND (epoch_us(arrival) - epoch_us(CAST(run_day AS TIMESTAMP))) / 86400e6 > 7"""

# Lot release

_LOTS = """WITH
cat AS (
  SELECT area, batch_id, count(DISTINCT results_file) AS files,
         max({'t': test_date, 'f': results_file}) AS latest
  FROM lot_results GROUP BY area, batch_id),
catalog AS (SELECT area, batch_id, files, latest.f AS chosen_file, latest.t AS test_date FROM cat),
rows AS (SELECT r.* FROM lot_results r JOIN catalog c
         ON r.area = c.area AND r.batch_id = c.batch_id AND r.results_file = c.chosen_file),
srows AS (
  SELECT area, batch_id, sensor_num, channel, count(*) AS wells,
         coalesce(list_sort(list(DISTINCT sensor_performance_result) FILTER (WHERE sensor_performance_result IS NOT NULL)),
                  []) AS performance,
         coalesce(list_sort(list(DISTINCT sensor_uniformity_result) FILTER (WHERE sensor_uniformity_result IS NOT NULL)),
                  []) AS uniformity,
         coalesce(list_sort(list(DISTINCT well_pass_rate) FILTER (WHERE well_pass_rate IS NOT NULL)), []) AS pass_rates,
         coalesce(list_sort(list(DISTINCT sensor_cv) FILTER (WHERE sensor_cv IS NOT NULL)), []) AS cvs
  FROM rows GROUP BY ALL),
lot_channels(channel, analyte) AS (VALUES ('51.9 G', 'SO2'), ('51.9 R', 'SO2'), ('51.9 LD G', 'SO2'),
  ('51.9 LD R', 'SO2'), ('33.39 G', 'NH3'), ('33.39 R', 'NH3')),
sensors AS (SELECT DISTINCT area, batch_id, sensor_num, split_part(sensor_num, '_', 1) AS prefix FROM rows),
sc AS (
  SELECT s.area, s.batch_id, s.sensor_num, c.channel,
         coalesce(len(r.performance) = 1 AND r.performance[1] = 'PASS', false)
         AND (c.channel LIKE '% LD %' OR coalesce(len(r.uniformity) = 1 AND r.uniformity[1] = 'PASS', false)) AS ok,
         CASE WHEN len(r.performance) = 1 THEN r.performance[1] ELSE 'N/A' END AS shown
  FROM sensors s JOIN lot_channels c ON c.analyte = s.prefix
  LEFT JOIN srows r ON r.area = s.area AND r.batch_id = s.batch_id AND r.sensor_num = s.sensor_num
                    AND r.channel = c.channel),
counts AS (
  SELECT k.area, k.batch_id, c.channel, count(sc.sensor_num) AS sensors,
         count(sc.sensor_num) FILTER (WHERE sc.ok) AS passing
  FROM catalog k CROSS JOIN lot_channels c
  LEFT JOIN sc ON sc.area = k.area AND sc.batch_id = k.batch_id AND sc.channel = c.channel
  GROUP BY ALL),
verdicts AS (
  SELECT area, batch_id, channel, CASE WHEN sensors > 0 AND passing = sensors THEN 'PASS' ELSE 'FAIL' END AS result
  FROM counts),
disp AS (
  SELECT area, batch_id, count(*) FILTER (WHERE result = 'PASS') AS channels_passed,
         count(*) FILTER (WHERE result <> 'PASS') AS channels_failed,
         CASE WHEN count(*) FILTER (WHERE result <> 'PASS') = 0 THEN 'PASS' ELSE 'FAIL' END AS disposition
  FROM verdicts GROUP BY ALL)
"""

LOT_CATALOG_SQL = _LOTS + "SELECT * FROM catalog"
LOT_SENSOR_ROWS_SQL = _LOTS + "SELECT * FROM srows"
LOT_SENSOR_COUNTS_SQL = _LOTS + "SELECT area, batch_id, prefix, count(*) AS sensors FROM sensors GROUP BY ALL"
LOT_CHANNEL_COUNTS_SQL = _LOTS + "SELECT area, batch_id, channel, sensors, passing, sensors - passing AS failing FROM counts"
LOT_CHANNEL_VERDICTS_SQL = _LOTS + "SELECT * FROM verdicts"
LOT_DISPOSITION_SQL = _LOTS + "SELECT * FROM disp"
LOT_INK_MATRIX_SQL = _LOTS + """SELECT area, batch_id, regexp_replace(channel, ' [GR]$', '') AS ink,
  max(result) FILTER (WHERE channel LIKE '% G') AS green, max(result) FILTER (WHERE channel LIKE '% R') AS red
FROM verdicts GROUP BY ALL"""
ORDERED_SENSOR_VALUES_SQL = _LOTS + """SELECT area, batch_id, channel,
  list(sensor_num || ': ' || shown ORDER BY sensor_num) AS "values"
FROM sc GROUP BY ALL"""
LOT_BATCH_DISAGREEMENT_SQL = _LOTS + """, stored AS (
  SELECT area, batch_id,
         coalesce(list_sort(list(DISTINCT batch_disposition) FILTER (WHERE batch_disposition IS NOT NULL)), [])
           AS stored
  FROM rows GROUP BY ALL)
SELECT d.area, d.batch_id, coalesce(s.stored, []) AS stored, d.disposition AS lot
FROM disp d LEFT JOIN stored s USING (area, batch_id)
WHERE (coalesce(s.stored, []) <> ['PASS'] AND d.disposition = 'PASS')
   OR (coalesce(s.stored, []) = ['PASS'] AND d.disposition = 'FAIL')"""

WELL_POSITION_FAILURES_SQL = _LOTS + """, w AS (
  SELECT area, channel, Well AS well, count(*) AS readings,
         count(*) FILTER (WHERE well_result IS NOT NULL AND trim(well_result) <> '') AS judged,
         count(*) FILTER (WHERE well_result IS NOT NULL AND trim(well_result) <> '' AND well_result <> 'PASS') AS failed,
         regexp_matches(Well, '^[A-Ha-h][0-9]{1,2}$') AND TRY_CAST(substr(Well, 2) AS INTEGER) BETWEEN 1 AND 12 AS on_plate
  FROM rows GROUP BY area, channel, Well)
SELECT area, channel, well,
       CASE WHEN on_plate THEN upper(substr(well, 1, 1)) END AS plate_row,
       CASE WHEN on_plate THEN TRY_CAST(substr(well, 2) AS INTEGER) END AS plate_col,
       CASE WHEN on_plate THEN upper(substr(well, 1, 1)) IN ('A', 'H') OR TRY_CAST(substr(well, 2) AS INTEGER) IN (1, 12) END
         AS edge,
       readings, judged, failed,
       CASE WHEN judged > 0 THEN round_even(100.0::DOUBLE * failed / judged * 10000, 0) / 10000 END AS fail_rate
FROM w"""

_REQUESTS = """WITH
d AS (
  SELECT DISTINCT request_id, area, CAST(try_strptime(t, '%Y-%m-%d') AS DATE) AS day
  FROM (SELECT request_id, area, unnest(test_dates) AS t FROM report_requests)
  WHERE regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL),
l AS (SELECT DISTINCT request_id, unnest(lots) AS batch_id FROM report_requests),
sel AS (
  SELECT d.request_id, r.results_file, r.batch_id, count(*) AS rows
  FROM d JOIN lot_results r ON r.area = d.area
   AND CASE WHEN regexp_matches(r.test_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN CAST(try_strptime(r.test_date, '%Y-%m-%d') AS DATE) END = d.day
  JOIN l ON l.request_id = d.request_id AND l.batch_id = r.batch_id
  GROUP BY ALL)
"""

SELECTED_LOT_ROWS_SQL = _REQUESTS + "SELECT * FROM sel"

REQUEST_COVERAGE_SQL = _REQUESTS + """, lots AS (
  SELECT request_id, unnest(list_distinct(lots)) AS batch_id FROM report_requests),
f AS (SELECT DISTINCT request_id, batch_id FROM sel)
SELECT q.request_id, nullif(trim(q.operator_name), '') AS operator,
  (SELECT count(*) FROM lots x WHERE x.request_id = q.request_id) AS lots_requested,
  (SELECT count(*) FROM lots x JOIN f USING (request_id, batch_id) WHERE x.request_id = q.request_id) AS lots_found,
  coalesce((SELECT list_sort(list(DISTINCT x.batch_id)) FROM lots x
            WHERE x.request_id = q.request_id AND NOT EXISTS (
              SELECT 1 FROM f WHERE f.request_id = x.request_id AND f.batch_id = x.batch_id)), []) AS unknown_lots
FROM report_requests q"""

MISSING_TEST_DATES_SQL = """WITH t AS (
  SELECT request_id, area, t AS date_text, count(*) AS occurrences
  FROM (SELECT request_id, area, unnest(test_dates) AS t FROM report_requests) GROUP BY ALL),
p AS (SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                     THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS parsed FROM t),
days AS (SELECT DISTINCT area, CAST(try_strptime(test_date, '%Y-%m-%d') AS DATE) AS parsed FROM lot_results
         WHERE regexp_matches(test_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'))
SELECT p.request_id, p.date_text, p.occurrences, p.parsed,
  CASE WHEN p.parsed IS NULL THEN 'malformed'
       WHEN NOT EXISTS (SELECT 1 FROM days x WHERE x.area = p.area AND x.parsed = p.parsed) THEN 'no_data'
       ELSE 'ok' END AS status
FROM p"""

LOT_RELEASE_RUN_SQL = _REQUESTS.replace("WITH\n", "WITH\n", 1) + """, cand AS (
  SELECT s.request_id, s.batch_id, s.results_file, q.area, q.operator_name,
         (SELECT max(test_date) FROM lot_results r WHERE r.results_file = s.results_file AND r.batch_id = s.batch_id
            AND r.area = q.area) AS test_date
  FROM sel s JOIN report_requests q USING (request_id)),
chosen AS (
  SELECT request_id, batch_id, arg_max(results_file, test_date || chr(1) || results_file) AS results_file,
         max(test_date || chr(1) || results_file) AS k, any_value(area) AS area, any_value(operator_name) AS operator_name
  FROM cand GROUP BY ALL),
rows AS (SELECT c.request_id, r.* FROM chosen c JOIN lot_results r
         ON r.results_file = c.results_file AND r.batch_id = c.batch_id AND r.area = c.area),
srows AS (
  SELECT request_id, batch_id, sensor_num, channel,
         list_sort(list(DISTINCT sensor_performance_result) FILTER (WHERE sensor_performance_result IS NOT NULL)) AS p,
         list_sort(list(DISTINCT sensor_uniformity_result) FILTER (WHERE sensor_uniformity_result IS NOT NULL)) AS u
  FROM rows GROUP BY ALL),
lot_channels(channel, analyte) AS (VALUES ('51.9 G', 'SO2'), ('51.9 R', 'SO2'), ('51.9 LD G', 'SO2'),
  ('51.9 LD R', 'SO2'), ('33.39 G', 'NH3'), ('33.39 R', 'NH3')),
sensors AS (SELECT DISTINCT request_id, batch_id, sensor_num, split_part(sensor_num, '_', 1) AS prefix FROM rows),
sc AS (
  SELECT s.request_id, s.batch_id, c.channel, s.sensor_num,
         coalesce(len(r.p) = 1 AND r.p[1] = 'PASS', false)
         AND (c.channel LIKE '% LD %' OR coalesce(len(r.u) = 1 AND r.u[1] = 'PASS', false)) AS ok
  FROM sensors s JOIN lot_channels c ON c.analyte = s.prefix
  LEFT JOIN srows r ON r.request_id = s.request_id AND r.batch_id = s.batch_id AND r.sensor_num = s.sensor_num
                    AND r.channel = c.channel),
counts AS (
  SELECT k.request_id, k.batch_id, c.channel, count(sc.sensor_num) AS n, count(sc.sensor_num) FILTER (WHERE sc.ok) AS ok
  FROM chosen k CROSS JOIN lot_channels c
  LEFT JOIN sc ON sc.request_id = k.request_id AND sc.batch_id = k.batch_id AND sc.channel = c.channel
  GROUP BY ALL),
v AS (SELECT request_id, batch_id,
             count(*) FILTER (WHERE n > 0 AND ok = n) AS channels_passed,
             count(*) FILTER (WHERE NOT (n > 0 AND ok = n)) AS channels_failed FROM counts GROUP BY ALL)
SELECT c.request_id, c.batch_id, c.results_file, split_part(c.k, chr(1), 1) AS analysis_date,
  nullif(trim(c.operator_name), '') AS operator, v.channels_passed, v.channels_failed,
  CASE WHEN v.channels_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS disposition
FROM chosen c JOIN v USING (request_id, batch_id)"""

# Variance study

_STUDY = """WITH
g0 AS (
  SELECT *, CASE lower(system_name) WHEN 'stonehenge' THEN 'Legacy' WHEN 'acropolis' THEN 'Pillars'
                 WHEN 'colosseum' THEN 'Pillars' ELSE 'dropped' END AS family,
         CASE WHEN lower(channel) = '51.9 g' AND upper(analyte) = 'SO2' THEN '51.9 G'
              WHEN lower(channel) = '51.9 r' AND upper(analyte) = 'SO2' THEN '51.9 R'
              WHEN lower(channel) = '51.9 ld g' AND upper(analyte) = 'SO2' THEN '51.9 LD G'
              WHEN lower(channel) = '51.9 ld r' AND upper(analyte) = 'SO2' THEN '51.9 LD R'
              WHEN lower(channel) = '33.39 g' AND upper(analyte) = 'NH3' THEN '33.39 G'
              WHEN lower(channel) = '33.39 r' AND upper(analyte) = 'NH3' THEN '33.39 R' END AS canon
  FROM study_readings),
gating AS (
  SELECT canon AS channel, family, batch_id, sensor_id, well_id, pct_change FROM g0
  WHERE canon IS NOT NULL AND sensor_id IS NOT NULL
    AND (family = 'Pillars' OR (family = 'Legacy' AND CASE WHEN canon LIKE '% LD %'
          THEN upper(well_id) IN ('C5,C6,D5,D6', 'D5,D6,E5,E6', 'C6,C7,D6,D7', 'D6,D7,E6,E7')
          ELSE upper(well_id) IN ('D6', 'D7', 'E6', 'E7') END))),
ss AS (
  SELECT channel, family, batch_id, sensor_id, count(pct_change) AS n, avg(pct_change) AS mean,
         CASE WHEN count(pct_change) >= 2 THEN stddev_samp(pct_change) END AS sd
  FROM gating GROUP BY ALL),
sig AS (SELECT channel, family, count(*) AS sensors, avg(sd) AS sigma_sensor FROM ss GROUP BY ALL),
bs AS (
  SELECT channel, family, batch_id, count(*) AS sensors, avg(mean) AS batch_mean,
         CASE WHEN count(*) >= 2 AND count(mean) = count(*) THEN var_samp(mean) END AS batch_var
  FROM ss GROUP BY ALL),
ps AS (
  SELECT channel, family, count(*) AS n_batches, avg(batch_mean) AS mu,
         CASE WHEN count(batch_mean) >= 2 THEN var_samp(batch_mean) END AS var_b, avg(batch_var) AS var_s
  FROM bs GROUP BY ALL),
vc0 AS (
  SELECT p.*, s.sigma_sensor, CASE p.family WHEN 'Legacy' THEN 4.0 WHEN 'Pillars' THEN 96.0 END AS n_w
  FROM ps p LEFT JOIN sig s USING (channel, family)),
vc1 AS (SELECT *, CASE WHEN var_s - sigma_sensor * sigma_sensor / n_w IS NOT NULL
                      THEN sqrt(greatest(var_s - sigma_sensor * sigma_sensor / n_w, 0.0)) END AS sigma_lot FROM vc0),
vc AS (SELECT *, CASE WHEN var_b - sigma_lot * sigma_lot / 6.0 - sigma_sensor * sigma_sensor / (n_w * 6.0) IS NOT NULL
                 THEN sqrt(greatest(var_b - sigma_lot * sigma_lot / 6.0 - sigma_sensor * sigma_sensor / (n_w * 6.0), 0.0))
                 END AS sigma_prod FROM vc1),
pk AS (
  SELECT channel, CASE WHEN length(batch_id) < 9 THEN batch_id
         ELSE substr(batch_id, 1, 8) || translate(substr(batch_id, 9, 1), 'JKLMNSTUVW', 'ABCDEABCDE') END AS pair_key,
         avg(batch_mean) FILTER (WHERE family = 'Legacy') AS legacy_mean,
         avg(batch_mean) FILTER (WHERE family = 'Pillars') AS pillars_mean
  FROM bs WHERE family IN ('Legacy', 'Pillars') GROUP BY ALL),
pairs AS (SELECT * FROM pk WHERE legacy_mean IS NOT NULL AND pillars_mean IS NOT NULL),
chans(channel) AS (VALUES ('51.9 G'), ('51.9 R'), ('51.9 LD G'), ('51.9 LD R'), ('33.39 G'), ('33.39 R')),
corr AS (
  SELECT c.channel, count(p.pair_key) AS n_pairs,
         CASE WHEN count(p.pair_key) >= 2 AND stddev_samp(p.legacy_mean) > 0 AND stddev_samp(p.pillars_mean) > 0
              THEN covar_samp(p.legacy_mean, p.pillars_mean) / (stddev_samp(p.legacy_mean) * stddev_samp(p.pillars_mean))
         END AS rho
  FROM chans c LEFT JOIN pairs p USING (channel) GROUP BY c.channel)
"""

STUDY_FAMILY_COUNTS_SQL = _STUDY + "SELECT family, count(*) AS rows FROM g0 GROUP BY family"
STUDY_GATING_READINGS_SQL = _STUDY + "SELECT * FROM gating"
STUDY_SENSOR_STATS_SQL = _STUDY + "SELECT * FROM ss"
WITHIN_SENSOR_SIGMA_SQL = _STUDY + "SELECT * FROM sig"
STUDY_BATCH_STATS_SQL = _STUDY + "SELECT * FROM bs"
PRODUCTION_STATS_SQL = _STUDY + "SELECT * FROM ps"
VARIANCE_COMPONENTS_SQL = _STUDY + "SELECT channel, family, n_batches, mu, sigma_sensor, sigma_lot, sigma_prod FROM vc"
FAMILY_PAIRS_SQL = _STUDY + "SELECT * FROM pairs"
FAMILY_CORRELATION_SQL = _STUDY + "SELECT * FROM corr"

# Operational views and jobs over the processor's tables.

_FILES = """, files AS (
  SELECT source_file, min(arrived_at) AS arrival, first(run_date ORDER BY row_ord) AS run_date
  FROM measurements GROUP BY source_file)
"""

SYSTEM_PASS_RATES_SQL = PROCESSOR_CTES + """, firstrun AS (
  SELECT source_file, batch_id, first(run_date ORDER BY row_ord) AS run_date FROM an GROUP BY ALL),
sys AS (
  SELECT CASE WHEN substr(r.batch_id, 9, 1) IN ('A', 'B', 'C', 'D', 'E') THEN 'Stonehenge'
              WHEN substr(r.batch_id, 9, 1) IN ('J', 'K', 'L', 'M', 'N') THEN 'Colosseum'
              WHEN substr(r.batch_id, 9, 1) IN ('S', 'T', 'U', 'V', 'W') THEN 'Acropolis' ELSE '' END AS system,
         substr(f.run_date, 1, 6) AS month, r.disposition
  FROM release r JOIN firstrun f USING (source_file, batch_id))
SELECT system, month, count(*) AS batches, count(*) FILTER (WHERE disposition = 'PASS') AS passed,
  count(*) FILTER (WHERE disposition = 'PASS') / count(*) AS pass_share
FROM sys GROUP BY ALL"""

CHANNEL_FAILURE_PARETO_SQL = PROCESSOR_CTES + """, c AS (
  SELECT sensor_analyte, channel, count(*) AS readings, count(*) FILTER (WHERE NOT coalesce(passes, false)) AS failed
  FROM clean WHERE gating GROUP BY ALL)
SELECT sensor_analyte, channel, readings, failed, failed / readings AS fail_share,
  rank() OVER (PARTITION BY sensor_analyte ORDER BY failed DESC) AS rank
FROM c"""

BATCH_RETEST_HISTORY_SQL = PROCESSOR_CTES + _FILES + """, h AS (
  SELECT r.batch_id, r.source_file, r.disposition, f.arrival FROM release r JOIN files f USING (source_file))
SELECT batch_id, count(*) AS files, list(disposition ORDER BY arrival, source_file) AS dispositions,
  arg_max(source_file, (arrival, source_file)) AS latest_file,
  arg_max(disposition, (arrival, source_file)) AS latest_disposition,
  bool_or(disposition = 'PASS') AS ever_passed
FROM h GROUP BY batch_id HAVING count(*) >= 2"""

DAILY_QC_SUMMARY_SQL = PROCESSOR_CTES + _FILES + """, s AS (SELECT source_file, count(*) AS n FROM catalog GROUP BY ALL),
b AS (SELECT source_file, count(*) AS n, count(*) FILTER (WHERE disposition = 'PASS') AS p FROM release GROUP BY ALL)
SELECT f.run_date, count(*) AS files, count(*) FILTER (WHERE f.source_file IN (SELECT source_file FROM bad)) AS quarantined,
  coalesce(sum(s.n), 0) AS sensors, coalesce(sum(b.n), 0) AS batches, coalesce(sum(b.p), 0) AS passed_batches
FROM files f LEFT JOIN s USING (source_file) LEFT JOIN b USING (source_file) GROUP BY f.run_date"""

ARCHIVE_BACKFILL_SQL = PROCESSOR_CTES + """, tags AS (
  SELECT DISTINCT path AS source_file,
    CASE WHEN substr(path, length('/mnt/plates/z_archive/') + 1) LIKE '%/%'
         THEN split_part(substr(path, length('/mnt/plates/z_archive/') + 1), '/', 1) ELSE 'unknown' END AS tag
  FROM landed_files WHERE root = 'z_archive' AND path LIKE '%\\_proc.csv' ESCAPE '\\'
    AND lower(regexp_extract(path, '[^/]*$')) NOT LIKE '%summary%')
SELECT r.source_file, r.batch_id, t.tag, r.perf_rate, r.unif_rate, r.disposition
FROM release r JOIN tags t USING (source_file)"""

RESULTS_WRITE_STATUS_SQL = PROCESSOR_CTES + """SELECT source_file,
  CASE WHEN min(arrived_at) < TIMESTAMP '2025-01-01' THEN 'exists_kept' ELSE 'created' END AS status
FROM measurements WHERE source_file NOT IN (SELECT source_file FROM bad) GROUP BY source_file"""

HOT_BATCH_PROFILE_SQL = PROCESSOR_CTES + _FILES + """, hot AS (
  SELECT batch_id FROM (
    SELECT batch_id, count(DISTINCT source_file) AS nf, count(*) AS nr FROM measurements
    WHERE batch_id IS NOT NULL GROUP BY batch_id)
  ORDER BY nf DESC, nr DESC, batch_id LIMIT 1)
SELECT r.source_file, b.sensors, r.perf_rate, r.unif_rate, r.disposition, f.arrival
FROM release r JOIN hot USING (batch_id) JOIN batch_counts b USING (source_file, batch_id)
JOIN files f USING (source_file)"""

SUPERSEDED_READINGS_SQL = PROCESSOR_CTES + """, copies AS (
  SELECT source_file, batch_id, run_name, frame, well, channel, row_ord,
         first(value ORDER BY value DESC NULLS LAST, intensity DESC NULLS LAST) AS value
  FROM raw GROUP BY ALL)
SELECT source_file, batch_id, run_name, frame, well, channel, count(*) AS copies,
  arg_max(value, row_ord) AS kept_value,
  list(value ORDER BY row_ord)[1:count(*) - 1] AS replaced_values
FROM copies GROUP BY source_file, batch_id, run_name, frame, well, channel HAVING count(*) > 1"""

ANNOTATED_READINGS_SQL = PROCESSOR_CTES + f""", means AS (
  SELECT source_file, batch_id, run_name, frame, channel,
         CASE WHEN count(value) = count(*) THEN round_even(avg(value) * 10000, 0) / 10000 END AS sensor_mean
  FROM clean WHERE mapped GROUP BY ALL),
centres AS (
  SELECT source_file, batch_id, run_name, frame, channel,
         CASE WHEN count(value) = count(*) THEN round_even(avg(value) * 10000, 0) / 10000 END AS centre_mean
  FROM clean WHERE {_CENTRE} AND (mapped OR channel IN ('51.9 LD G', '51.9 LD R')) GROUP BY ALL)
SELECT c.source_file, c.batch_id, c.run_name, c.frame, c.well, c.channel, c.value, c.passes,
  m.sensor_mean, z.centre_mean, v.cv, v.cv_pass
FROM clean c
LEFT JOIN means m USING (source_file, batch_id, run_name, frame, channel)
LEFT JOIN centres z USING (source_file, batch_id, run_name, frame, channel)
LEFT JOIN cv v USING (source_file, batch_id, run_name, frame, channel)"""

STREAM_BATCH_DISPOSITIONS_SQL = BATCH_RELEASE_RUN_SQL

STREAM_QUARANTINE_ALERTS_SQL = PROCESSOR_CTES + _FILES + """SELECT q.source_file, q.reason, f.arrival AS alerted_at
FROM quarantine q JOIN files f USING (source_file)"""

STREAM_FILE_LEDGER_SQL = PROCESSOR_CTES + _FILES + """, b AS (SELECT source_file, count(*) AS n FROM release GROUP BY ALL)
SELECT f.source_file,
  CASE WHEN f.source_file IN (SELECT source_file FROM bad) THEN 'quarantined' ELSE 'processed' END AS status,
  coalesce(b.n, 0) AS batches, f.arrival AS first_arrived_at
FROM files f LEFT JOIN b USING (source_file)"""

STREAM_DAILY_PASS_COUNTS_SQL = PROCESSOR_CTES + _FILES + """, b AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE disposition = 'PASS') AS p FROM release GROUP BY ALL)
SELECT f.run_date, coalesce(sum(b.n), 0) AS batches, coalesce(sum(b.p), 0) AS passed_batches
FROM files f LEFT JOIN b USING (source_file) GROUP BY f.run_date"""


STUDY_BATCH_OUTLIERS_SQL = _STUDY + """SELECT bs.channel, bs.family, bs.batch_id, bs.batch_mean, ps.mu, sqrt(ps.var_b) AS spread,
  CASE WHEN ps.var_b > 0 THEN (bs.batch_mean - ps.mu) / sqrt(ps.var_b) END AS deviation,
  coalesce(ps.var_b > 0 AND abs(bs.batch_mean - ps.mu) > 2 * sqrt(ps.var_b), false) AS outlier
FROM bs JOIN ps USING (channel, family)"""

BATCH_RETEST_DRIFT_SQL = BATCH_CENTRE_MEANS_SQL.replace("SELECT g.source_file", ", cm AS (SELECT g.source_file") + ")" + _FILES + """,
t AS (
  SELECT cm.batch_id, cm.channel, cm.source_file, f.run_date, cm.centre_mean,
         row_number() OVER w AS test_no, cm.centre_mean - lag(cm.centre_mean) OVER w AS change,
         cm.centre_mean - first(cm.centre_mean) OVER w AS from_first,
         count(*) OVER (PARTITION BY cm.batch_id, cm.channel) AS tests
  FROM cm JOIN files f USING (source_file) WHERE cm.centre_mean IS NOT NULL
  WINDOW w AS (PARTITION BY cm.batch_id, cm.channel ORDER BY f.run_date NULLS FIRST, cm.source_file))
SELECT * EXCLUDE (tests) FROM t WHERE tests > 1"""

_JUDGED_SENSORS = PROCESSOR_CTES + """SELECT r.source_file, r.batch_id, r.perf_rate, r.unif_rate, r.disposition,
  list(s.run_name || '/' || s.frame) FILTER (WHERE s.sensor_pass AND s.uniform) AS good,
  list(s.run_name || '/' || s.frame) FILTER (WHERE NOT (s.sensor_pass AND s.uniform)) AS bad
FROM release r LEFT JOIN sensors s USING (source_file, batch_id) GROUP BY ALL"""

SPEC_REVISION_IMPACT_SQL = f"""WITH before AS ({_JUDGED_SENSORS}),
after AS ({_JUDGED_SENSORS.replace("FROM channel_specs", "FROM (SELECT * REPLACE ('pass/fail' AS well_performance_result_type) FROM channel_specs)")})
SELECT b.source_file, b.batch_id, b.perf_rate AS old_perf_rate, a.perf_rate AS new_perf_rate,
  b.unif_rate AS old_unif_rate, a.unif_rate AS new_unif_rate, b.disposition AS old_disposition,
  a.disposition AS new_disposition, coalesce(len(list_intersect(b.good, a.bad)), 0) AS sensors_lost,
  coalesce(len(list_intersect(b.bad, a.good)), 0) AS sensors_gained
FROM before b LEFT JOIN after a USING (source_file, batch_id)"""

RESULTS_LOT_RELEASE_SQL = PROCESSOR_CTES + """, ch(channel, analyte) AS (
  VALUES ('51.9 G', 'SO2'), ('51.9 R', 'SO2'), ('51.9 LD G', 'SO2'), ('51.9 LD R', 'SO2'), ('33.39 G', 'NH3'), ('33.39 R', 'NH3')),
checked AS (
  SELECT s.source_file, s.batch_id, ch.channel,
         CASE WHEN ch.channel LIKE '% LD %' THEN coalesce(s.leak_pass, false)
              ELSE s.regular_pass AND coalesce(cv.cv_pass, false) END AS ok
  FROM sensors s JOIN ch USING (analyte)
  LEFT JOIN cv ON (cv.source_file, cv.batch_id, cv.run_name, cv.frame, cv.channel)
                = (s.source_file, s.batch_id, s.run_name, s.frame, ch.channel)),
good AS (SELECT source_file, batch_id, channel FROM checked GROUP BY ALL HAVING bool_and(ok)),
lots AS (
  SELECT r.source_file, r.batch_id, r.disposition,
         coalesce(list_sort(list(ch.channel) FILTER (WHERE good.channel IS NULL)), []) AS failed_channels
  FROM release r CROSS JOIN ch LEFT JOIN good USING (source_file, batch_id, channel) GROUP BY ALL)
SELECT source_file, batch_id, failed_channels, CASE WHEN len(failed_channels) = 0 THEN 'PASS' ELSE 'FAIL' END AS lot_disposition,
  disposition AS batch_disposition FROM lots"""

PRINTED_SENSOR_LINES_SQL = _LOTS + """, p AS (
  SELECT *, CASE WHEN len(pass_rates) = 1 THEN CAST(round_even(pass_rates[1] * 10000, 0) / 10000 AS DECIMAL(38, 4)) END AS rate,
         CASE WHEN len(cvs) = 1 THEN CAST(round_even(cvs[1] * 10000, 0) / 10000 AS DECIMAL(38, 4)) END AS one_cv
  FROM srows)
SELECT area, batch_id, sensor_num, channel, batch_id || '_' || sensor_num AS sensor_key,
  regexp_replace(channel, ' [^ ]*$', '') AS ink,
  CASE WHEN regexp_extract(channel, '[^ ]*$') LIKE '%G%' THEN 'Green' ELSE 'Red' END AS colour,
  coalesce(regexp_replace(CAST(rate AS VARCHAR), '0{1,3}$', '') || '%', 'N/A') AS pass_rate,
  CASE WHEN len(performance) = 1 THEN performance[1] ELSE 'N/A' END AS performance,
  coalesce(regexp_replace(CAST(one_cv AS VARCHAR), '0{1,3}$', '') || '%', 'N/A') AS cv,
  CASE WHEN len(uniformity) = 1 THEN uniformity[1] ELSE 'N/A' END AS uniformity
FROM p"""

REFERENCE_SQL = {
    "study_batch_outliers": STUDY_BATCH_OUTLIERS_SQL,
    "batch_retest_drift": BATCH_RETEST_DRIFT_SQL,
    "spec_revision_impact": SPEC_REVISION_IMPACT_SQL,
    "results_lot_release": RESULTS_LOT_RELEASE_SQL,
    "printed_sensor_lines": PRINTED_SENSOR_LINES_SQL,
    "file_quarantine": FILE_QUARANTINE_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "well_verdicts": WELL_VERDICTS_SQL,
    "sensor_catalog": SENSOR_CATALOG_SQL,
    "sensor_performance": SENSOR_PERFORMANCE_SQL,
    "sensor_uniformity": SENSOR_UNIFORMITY_SQL,
    "sensor_channel_means": SENSOR_CHANNEL_MEANS_SQL,
    "sensor_centre_means": SENSOR_CENTRE_MEANS_SQL,
    "sensor_verdict_summary": SENSOR_VERDICT_SUMMARY_SQL,
    "batch_catalog": BATCH_CATALOG_SQL,
    "batch_performance": BATCH_PERFORMANCE_SQL,
    "batch_uniformity": BATCH_UNIFORMITY_SQL,
    "batch_disposition": BATCH_DISPOSITION_SQL,
    "batch_release_run": BATCH_RELEASE_RUN_SQL,
    "batch_centre_means": BATCH_CENTRE_MEANS_SQL,
    "sentinel_report": SENTINEL_REPORT_SQL,
    "channel_names": CHANNEL_NAMES_SQL,
    "batch_system_decode": BATCH_SYSTEM_DECODE_SQL,
    "parsed_specs": PARSED_SPECS_SQL,
    "rollup_limits": ROLLUP_LIMITS_SQL,
    "analyte_channels": ANALYTE_CHANNELS_SQL,
    "spec_labels": SPEC_LABELS_SQL,
    "measurement_file_discovery": MEASUREMENT_FILE_DISCOVERY_SQL,
    "archive_file_tags": ARCHIVE_FILE_TAGS_SQL,
    "results_destination": RESULTS_DESTINATION_SQL,
    "file_inventory_reconcile": FILE_INVENTORY_RECONCILE_SQL,
    "late_files": LATE_FILES_SQL,
    "lot_catalog": LOT_CATALOG_SQL,
    "lot_sensor_rows": LOT_SENSOR_ROWS_SQL,
    "lot_sensor_counts": LOT_SENSOR_COUNTS_SQL,
    "lot_channel_counts": LOT_CHANNEL_COUNTS_SQL,
    "lot_channel_verdicts": LOT_CHANNEL_VERDICTS_SQL,
    "lot_disposition": LOT_DISPOSITION_SQL,
    "lot_ink_matrix": LOT_INK_MATRIX_SQL,
    "well_position_failures": WELL_POSITION_FAILURES_SQL,
    "ordered_sensor_values": ORDERED_SENSOR_VALUES_SQL,
    "lot_batch_disagreement": LOT_BATCH_DISAGREEMENT_SQL,
    "selected_lot_rows": SELECTED_LOT_ROWS_SQL,
    "request_coverage": REQUEST_COVERAGE_SQL,
    "missing_test_dates": MISSING_TEST_DATES_SQL,
    "lot_release_run": LOT_RELEASE_RUN_SQL,
    "study_family_counts": STUDY_FAMILY_COUNTS_SQL,
    "study_gating_readings": STUDY_GATING_READINGS_SQL,
    "study_sensor_stats": STUDY_SENSOR_STATS_SQL,
    "within_sensor_sigma": WITHIN_SENSOR_SIGMA_SQL,
    "study_batch_stats": STUDY_BATCH_STATS_SQL,
    "production_stats": PRODUCTION_STATS_SQL,
    "variance_components": VARIANCE_COMPONENTS_SQL,
    "family_pairs": FAMILY_PAIRS_SQL,
    "family_correlation": FAMILY_CORRELATION_SQL,
    "system_pass_rates": SYSTEM_PASS_RATES_SQL,
    "channel_failure_pareto": CHANNEL_FAILURE_PARETO_SQL,
    "batch_retest_history": BATCH_RETEST_HISTORY_SQL,
    "daily_qc_summary": DAILY_QC_SUMMARY_SQL,
    "archive_backfill": ARCHIVE_BACKFILL_SQL,
    "results_write_status": RESULTS_WRITE_STATUS_SQL,
    "hot_batch_profile": HOT_BATCH_PROFILE_SQL,
    "superseded_readings": SUPERSEDED_READINGS_SQL,
    "annotated_readings": ANNOTATED_READINGS_SQL,
}
