"""Reference SQL (DuckDB dialect) stating what several named queries return.

Each entry reads the Parquet tables registered as views under their own names
(``txn_docs``, ``txn_delta``, ``target_txn``, ``ledger_runs``, ``ledger_parts``,
``job_logs``, ``profile_export``).  The tests compare the Spark result of each query with
the result of its SQL, as multisets of rows.  Queries whose result depends on the load time,
on a sample estimate or on JSON parsing rules are checked by other tests instead.
"""

# ObjectId token bucket: floor(first 8 hex digits * 16 / 2^32), -1 for other keys.
_BUCKET = ("CASE WHEN regexp_full_match({k}, '[0-9a-fA-F]{{24}}') "
           "THEN floor(('0x' || substr({k}, 1, 8))::BIGINT * 16 / 4294967296)::INTEGER "
           "ELSE -1 END")

_FLAT_SOURCE = """
    SELECT _id AS id, customerId AS customer_id, TRY_CAST(orderTotal AS DECIMAL(18,2)) AS order_total,
           status, createdAt AS created_at
    FROM txn_docs
"""

_BATCH = """
    SELECT _id AS id, customerId AS customer_id, TRY_CAST(orderTotal AS DECIMAL(18,2)) AS order_total,
           status, createdAt AS created_at, exportedAt
    FROM txn_delta
"""

_LATEST = f"""
    SELECT * FROM ({_BATCH}) b
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exportedAt DESC,
        order_total DESC NULLS LAST, status DESC NULLS LAST,
        customer_id DESC NULLS LAST, created_at DESC NULLS LAST) = 1
"""

_FIRST = f"""
    SELECT * FROM ({_BATCH}) b
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exportedAt ASC,
        order_total ASC NULLS FIRST, status ASC NULLS FIRST,
        customer_id ASC NULLS FIRST, created_at ASC NULLS FIRST) = 1
"""

_AUDIT = "'LOADER' AS created_by, '2024-12-16' AS migration_date, 'DOCSTORE_PROD' AS source_system"

_TARGET = ("SELECT id, customer_id, order_total, status, created_at, created_by, migration_date, "
           "source_system FROM target_txn")

_DIFF = f"""
    WITH s AS ({_FLAT_SOURCE}),
         t AS (SELECT id, customer_id, order_total, status, created_at FROM target_txn),
         j AS (
           SELECT coalesce(s.id, t.id) AS id, s.id AS sid, t.id AS tid,
                  concat_ws(',',
                    CASE WHEN s.customer_id IS DISTINCT FROM t.customer_id THEN 'customer_id' END,
                    CASE WHEN s.order_total IS DISTINCT FROM t.order_total THEN 'order_total' END,
                    CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
                    CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END) AS cols
           FROM s FULL OUTER JOIN t ON s.id = t.id)
"""

_ERROR_CLASS = """CASE
    WHEN regexp_matches({m}, '(?is)snapshot too old') THEN 'snapshot_too_old'
    WHEN regexp_matches({m}, '(?is)serialization|concurrent update') THEN 'serialization'
    WHEN regexp_matches({m}, '(?is)connection.*(refused|timeout)') THEN 'connection'
    WHEN regexp_matches({m}, '(?is)duplicate key') THEN 'duplicate_key'
    ELSE 'other' END"""

_RUNS = "(SELECT DISTINCT * FROM ledger_runs)"
_PARTS = "(SELECT DISTINCT * FROM ledger_parts)"
_LOGS = "(SELECT DISTINCT * FROM job_logs)"

_DURATIONS = f"""
    WITH e AS (
      SELECT run, line_no,
             CASE WHEN regexp_matches(line, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} ')
                  THEN strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
             regexp_extract(line, 'Partition (\\d+): Starting execution', 1) AS s,
             regexp_extract(line, 'Partition (\\d+) completed', 1) AS d,
             regexp_extract(line, 'Error executing partition (\\d+):', 1) AS f
      FROM {_LOGS}),
    starts AS (SELECT run, s::INTEGER AS n, line_no, ts FROM e WHERE s <> ''),
    ends AS (SELECT run, d::INTEGER AS n, line_no, ts, 'completed' AS outcome FROM e WHERE d <> ''
             UNION ALL
             SELECT run, f::INTEGER AS n, line_no, ts, 'failed' AS outcome FROM e WHERE f <> ''),
    firsts AS (
      SELECT st.run, st.n, st.line_no, st.ts,
             min({{'l': en.line_no, 't': en.ts, 'o': en.outcome}}) AS en
      FROM starts st LEFT JOIN ends en
        ON en.run = st.run AND en.n = st.n AND en.line_no > st.line_no
      GROUP BY st.run, st.n, st.line_no, st.ts)
    SELECT run, n AS partition_id, ts AS started,
           coalesce(en.o, 'unfinished') AS outcome,
           CASE WHEN en.l IS NOT NULL THEN (epoch(en.t) - epoch(ts))::BIGINT END AS seconds
    FROM firsts
"""

MIGRATE_FLAT_TRANSACTIONS_SQL = f"""
        SELECT id, customer_id, order_total, status, created_at, {_AUDIT}
        FROM ({_FLAT_SOURCE}) s WHERE id IS NOT NULL"""

MIGRATE_PAID_TRANSACTIONS_SQL = """
        SELECT _id AS id, customerId AS customer_id,
               TRY_CAST(orderTotal AS DECIMAL(18,2)) AS order_total
        FROM txn_docs WHERE status = 'PAID'"""

UPSERT_DELTA_REPLACE_SQL = f"""
        WITH k AS ({_LATEST})
        SELECT id, customer_id, order_total, status, created_at, {_AUDIT} FROM k
        UNION ALL
        SELECT * FROM ({_TARGET}) t WHERE id NOT IN (SELECT id FROM k)"""

INSERT_DELTA_IF_ABSENT_SQL = f"""
        WITH k AS ({_FIRST})
        SELECT * FROM ({_TARGET}) t
        UNION ALL
        SELECT id, customer_id, order_total, status, created_at, {_AUDIT} FROM k
        WHERE id NOT IN (SELECT id FROM target_txn)"""

APPEND_DELTA_WITH_CONFLICT_CHECK_SQL = f"""
        SELECT *, 'target' AS origin FROM ({_TARGET}) t
        UNION ALL
        SELECT id, customer_id, order_total, status, created_at, {_AUDIT}, 'batch' AS origin
        FROM ({_BATCH}) b"""

TRUNCATE_AND_LOAD_SQL = f"""
        SELECT id, customer_id, order_total, status, created_at, {_AUDIT} FROM ({_LATEST}) k"""

VALIDATE_MIGRATION_SQL = f"""
        {_DIFF}
        SELECT count(sid) AS source_rows, count(tid) AS target_rows,
               count(*) FILTER (WHERE tid IS NULL) AS missing,
               count(*) FILTER (WHERE sid IS NULL) AS extra,
               count(*) FILTER (WHERE sid IS NOT NULL AND tid IS NOT NULL AND cols <> '') AS changed,
               count(sid) = count(tid) AS counts_match,
               count(*) FILTER (WHERE tid IS NULL OR sid IS NULL OR cols <> '') = 0 AS data_match
        FROM j"""

FULL_ROW_DIFF_SQL = f"""
        {_DIFF}
        SELECT id,
               CASE WHEN tid IS NULL THEN 'missing' WHEN sid IS NULL THEN 'extra' ELSE 'changed' END AS kind,
               CASE WHEN tid IS NOT NULL AND sid IS NOT NULL THEN cols END AS changed_columns
        FROM j WHERE tid IS NULL OR sid IS NULL OR cols <> ''"""

SAMPLED_ROW_DIFF_SQL = f"""
        {_DIFF},
        sample AS (SELECT id FROM (SELECT id FROM s UNION SELECT id FROM t) u
                   ORDER BY md5(id), id LIMIT 1000)
        SELECT id,
               CASE WHEN tid IS NULL THEN 'missing' WHEN sid IS NULL THEN 'extra' ELSE 'changed' END AS kind
        FROM j WHERE id IN (SELECT id FROM sample) AND (tid IS NULL OR sid IS NULL OR cols <> '')"""

RECONCILE_COUNTS_SQL = f"""
        WITH s AS (SELECT {_BUCKET.format(k='_id')} AS bucket, count(*) AS n FROM txn_docs GROUP BY 1),
             t AS (SELECT {_BUCKET.format(k='id')} AS bucket, count(*) AS n FROM target_txn GROUP BY 1)
        SELECT coalesce(s.bucket, t.bucket) AS bucket, coalesce(s.n, 0) AS source_rows,
               coalesce(t.n, 0) AS target_rows, coalesce(t.n, 0) - coalesce(s.n, 0) AS difference,
               CASE WHEN coalesce(t.n, 0) = coalesce(s.n, 0) THEN 'MATCH'
                    WHEN coalesce(t.n, 0) > coalesce(s.n, 0) THEN 'SURPLUS' ELSE 'SHORTFALL' END AS verdict
        FROM s FULL OUTER JOIN t ON s.bucket = t.bucket"""

BUCKET_BOUNDS_SQL = f"""
        SELECT {_BUCKET.format(k='_id')} AS bucket, count(*) AS rows, min(_id) AS min_id, max(_id) AS max_id,
               min(createdAt) AS min_created, max(createdAt) AS max_created,
               count(*) FILTER (WHERE createdAt IS NULL) AS null_created
        FROM txn_docs GROUP BY 1"""

KEY_SAMPLE_SQL = f"""
        WITH k AS (SELECT {_BUCKET.format(k='_id')} AS bucket, '_id=' || _id AS key_text,
                          count(*) AS occurrences
                   FROM txn_delta GROUP BY 1, 2)
        SELECT bucket, key_text, occurrences FROM k
        QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY md5(key_text), key_text) <= 100"""

MERGE_PREVIEW_SQL = f"""
        WITH k AS ({_LATEST}),
             n AS (SELECT _id AS id, count(*) AS batch_rows FROM txn_delta GROUP BY 1)
        SELECT k.id,
               CASE WHEN t.id IS NULL THEN 'insert'
                    WHEN k.customer_id IS DISTINCT FROM t.customer_id
                      OR k.order_total IS DISTINCT FROM t.order_total
                      OR k.status IS DISTINCT FROM t.status
                      OR k.created_at IS DISTINCT FROM t.created_at THEN 'update'
                    ELSE 'unchanged' END AS action,
               n.batch_rows
        FROM k LEFT JOIN target_txn t ON t.id = k.id JOIN n ON n.id = k.id"""

DUPLICATE_KEY_REPORT_SQL = """
        SELECT _id, count(*) AS occurrences,
               count(*) - count(DISTINCT {'a': _id, 'b': customerId, 'c': orderTotal, 'd': status,
                                          'e': createdAt, 'f': updatedAt, 'g': exportedAt}) AS exact_repeats,
               count(DISTINCT {'b': customerId, 'c': orderTotal, 'd': status,
                               'e': createdAt, 'f': updatedAt}) AS versions,
               min(exportedAt) AS first_exported, max(exportedAt) AS last_exported
        FROM txn_delta GROUP BY _id HAVING count(*) > 1"""

LATE_CHANGE_REPORT_SQL = """
        SELECT * FROM (
          SELECT r._id, r.exportedAt, r.updatedAt,
                 (SELECT max(u.updatedAt) FROM txn_delta u
                  WHERE u._id = r._id AND u.exportedAt < r.exportedAt) AS newer_seen
          FROM txn_delta r) x
        WHERE updatedAt < newer_seen"""

RESOLVE_KEY_SQL = """
        WITH d AS (SELECT 'txn_docs' AS table_name, '_id' AS key_columns, _id AS k FROM txn_docs
                   UNION ALL SELECT 'txn_delta', '_id', _id FROM txn_delta
                   UNION ALL SELECT 'target_txn', 'id', id FROM target_txn),
             g AS (SELECT table_name, key_columns, k, count(*) AS n FROM d GROUP BY ALL)
        SELECT table_name, key_columns, sum(n)::BIGINT AS rows,
               count(k) AS distinct_keys,
               count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
               coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_key_rows,
               count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0
                 AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AS usable
        FROM g GROUP BY table_name, key_columns"""

NORMALIZE_TIMESTAMPS_SQL = """
        SELECT _id,
          regexp_replace(strftime(createdAt, '%Y-%m-%dT%H:%M:%S.%f'), '(\\.000000|000)$', '') || 'Z' AS createdAt,
          regexp_replace(strftime(updatedAt, '%Y-%m-%dT%H:%M:%S.%f'), '(\\.000000|000)$', '') || 'Z' AS updatedAt
        FROM txn_docs"""

ENCODE_BINARY_SQL = "SELECT _id, to_base64(payload) AS payload FROM txn_docs"

SOURCE_FILTER_SQL = "SELECT * FROM txn_docs WHERE status = 'PAID'"

SOURCE_PROJECT_SQL = "SELECT _id, customerId, orderTotal FROM txn_docs"

SINGLE_PARTITION_SQL = "SELECT _id, 0 AS bucket FROM txn_docs"

CAST_COLUMNS_SQL = """
        SELECT _id AS id, TRY_CAST(orderTotal AS DECIMAL(18,2)) AS order_total,
               CAST(createdAt AS DATE) AS created_at, CAST(customerId AS VARCHAR) AS customer_id,
               CASE WHEN regexp_full_match(trim(note, E' \\t\\n\\r\\f\\x0B'), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(note, E' \\t\\n\\r\\f\\x0B') AS INTEGER) END AS note
        FROM txn_docs"""

CAST_LOSS_REPORT_SQL = """
        WITH c AS (
          SELECT orderTotal, customerId, createdAt, note,
                 CASE WHEN regexp_full_match(trim(note, E' \\t\\n\\r\\f\\x0B'), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(note, E' \\t\\n\\r\\f\\x0B') AS INTEGER) END AS note_int
          FROM txn_docs),
        u AS (
        SELECT 'order_total' AS column, 'double' AS source_type, 'decimal(18,2)' AS target_type,
               count(*) AS rows, count(orderTotal) AS non_null,
               count(*) FILTER (WHERE orderTotal IS NOT NULL
                                  AND TRY_CAST(orderTotal AS DECIMAL(18,2)) IS NULL) AS lost
        FROM c
        UNION ALL
        SELECT 'created_at', 'timestamp', 'date', count(*), count(createdAt), 0 FROM c
        UNION ALL
        SELECT 'customer_id', 'bigint', 'string', count(*), count(customerId), 0 FROM c
        UNION ALL
        SELECT 'note', 'string', 'int', count(*), count(note),
               count(*) FILTER (WHERE note IS NOT NULL AND note_int IS NULL) FROM c)
        SELECT *, CASE WHEN non_null > 0 THEN lost / non_null ELSE 0.0 END AS lost_share FROM u"""

RUN_LEDGER_SQL = f"""
        SELECT r.table_name, r.run_id, r.run_type, r.prev_run_id, r.status,
               count(p.run_id) AS partitions,
               count(*) FILTER (WHERE p.status = 'PASS') AS passed,
               count(*) FILTER (WHERE p.status = 'FAIL') AS failed,
               count(*) FILTER (WHERE p.status = 'STARTED') AS started,
               count(*) FILTER (WHERE p.status = 'NOT_STARTED') AS not_started
        FROM {_RUNS} r LEFT JOIN {_PARTS} p ON p.table_name = r.table_name AND p.run_id = r.run_id
        GROUP BY r.table_name, r.run_id, r.run_type, r.prev_run_id, r.status"""

PENDING_PARTITIONS_SQL = f"""
        SELECT table_name, run_id, partition_id, token_min, token_max, status
        FROM {_PARTS} p WHERE status IN ('NOT_STARTED', 'STARTED', 'FAIL')"""

LOAD_METRICS_SQL = f"""
        WITH p AS (
          SELECT table_name, run_id,
                 count(*) FILTER (WHERE status = 'PASS') AS passed,
                 count(*) FILTER (WHERE status = 'FAIL') AS failed,
                 sum(TRY_CAST(regexp_extract(run_info, 'rowsWritten=(\\d+)', 1) AS BIGINT))
                   FILTER (WHERE status = 'PASS') AS w,
                 sum(TRY_CAST(regexp_extract(run_info, 'rowsSkipped=(\\d+)', 1) AS BIGINT))
                   FILTER (WHERE status = 'PASS') AS s
          FROM {_PARTS} x GROUP BY 1, 2),
        m AS (
          SELECT r.table_name, r.run_id, r.status,
                 coalesce(p.w, 0) AS rows_written, coalesce(p.s, 0) AS rows_skipped,
                 coalesce(p.passed, 0) AS partitions_completed, coalesce(p.failed, 0) AS partitions_failed,
                 CASE WHEN r.end_time IS NOT NULL
                      THEN trunc((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000000.0)::BIGINT END
                   AS elapsed_seconds
          FROM {_RUNS} r LEFT JOIN p ON p.table_name = r.table_name AND p.run_id = r.run_id)
        SELECT table_name, run_id, status, rows_written + rows_skipped AS rows_read, rows_written,
               rows_skipped, partitions_completed, partitions_failed, elapsed_seconds,
               CASE WHEN elapsed_seconds IS NULL THEN NULL WHEN elapsed_seconds = 0 THEN 0.0
                    ELSE rows_written / elapsed_seconds END AS throughput
        FROM m"""

FAILURES_BY_ERROR_CLASS_SQL = f"""
        SELECT table_name, {_ERROR_CLASS.format(m='run_info')} AS error_class,
               count(*) AS failed_partitions, count(DISTINCT run_id) AS runs
        FROM {_PARTS} p WHERE status = 'FAIL' GROUP BY 1, 2"""

STUCK_RUNS_SQL = f"""
        SELECT r.table_name, r.run_id, r.start_time,
               count(p.run_id) FILTER (WHERE p.status IN ('NOT_STARTED', 'STARTED', 'FAIL')) AS pending,
               count(p.run_id) FILTER (WHERE p.status = 'PASS') AS passed
        FROM {_RUNS} r LEFT JOIN {_PARTS} p ON p.table_name = r.table_name AND p.run_id = r.run_id
        WHERE r.status = 'STARTED'
          AND NOT EXISTS (SELECT 1 FROM ledger_runs c
                          WHERE c.table_name = r.table_name AND c.prev_run_id = r.run_id)
        GROUP BY r.table_name, r.run_id, r.start_time"""

RUN_HISTORY_SQL = f"""
        WITH RECURSIVE r AS (SELECT DISTINCT table_name, run_id, prev_run_id FROM ledger_runs),
        walk(table_name, run_id, cur, depth, seen) AS (
          SELECT table_name, run_id, run_id, 0, [run_id] FROM r
          UNION ALL
          SELECT w.table_name, w.run_id, p.run_id, w.depth + 1, list_append(w.seen, p.run_id)
          FROM walk w
          JOIN r c ON c.table_name = w.table_name AND c.run_id = w.cur AND c.prev_run_id <> 0
          JOIN r p ON p.table_name = c.table_name AND p.run_id = c.prev_run_id
          WHERE NOT list_contains(w.seen, p.run_id))
        SELECT table_name, run_id, arg_max(cur, depth) AS root_run_id, max(depth)::INTEGER AS depth
        FROM walk GROUP BY table_name, run_id"""

LOG_DIAGNOSTICS_SQL = f"""
        WITH l AS (
          SELECT run, line_no, line,
                 TRY_CAST(regexp_extract(line, '(?i)(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\\s*rows/sec', 1)
                          AS DOUBLE) AS tp,
                 regexp_matches(line, '(?i)throughput.*rows/sec') AS is_tp
          FROM {_LOGS} x),
        a AS (
          SELECT run,
                 count(*) FILTER (WHERE regexp_matches(line, '(?i)error|failed|exception')) AS error_lines,
                 count(*) FILTER (WHERE contains(line, 'completed (INSERT mode)')) AS insert_completions,
                 count(*) FILTER (WHERE contains(line, 'completed (COPY mode)')) AS copy_completions,
                 count(*) FILTER (WHERE regexp_matches(line, '(?i)snapshot too old')) AS snapshot_too_old,
                 count(*) FILTER (WHERE regexp_matches(line, '(?i)serialization|concurrent update'))
                   AS serialization_conflicts,
                 count(*) FILTER (WHERE regexp_matches(line, '(?is)connection.*(timeout|refused)'))
                   AS connection_errors,
                 max({{'n': line_no, 'v': tp}}) FILTER (WHERE is_tp) AS last_tp
          FROM l GROUP BY run)
        SELECT run, error_lines, insert_completions, copy_completions, snapshot_too_old,
               serialization_conflicts, connection_errors, last_tp.v AS last_throughput,
               CASE WHEN insert_completions + copy_completions = 0 THEN 'NO_COMPLETIONS'
                    WHEN insert_completions + copy_completions < 5 THEN 'FEW_COMPLETIONS'
                    WHEN error_lines > 10 THEN 'HIGH_ERRORS' ELSE 'PROGRESSING' END AS verdict
        FROM a"""

DAILY_ERROR_TREND_SQL = f"""
        SELECT CAST(substr(line, 1, 10) AS DATE) AS day, {_ERROR_CLASS.format(m='line')} AS error_class,
               count(*) AS lines, count(DISTINCT run) AS runs
        FROM {_LOGS} x
        WHERE regexp_matches(line, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} ERROR')
        GROUP BY 1, 2"""

LEDGER_LOG_CONSISTENCY_SQL = f"""
        WITH p AS (SELECT table_name, run_id,
                          count(*) FILTER (WHERE status = 'PASS') AS lp,
                          count(*) FILTER (WHERE status = 'FAIL') AS lf
                   FROM {_PARTS} x GROUP BY 1, 2),
             g AS (SELECT run,
                          count(*) FILTER (WHERE contains(line, 'completed (COPY mode)')
                                             OR contains(line, 'completed (INSERT mode)')) AS lc,
                          count(*) FILTER (WHERE contains(line, 'Error executing partition')) AS lfl
                   FROM {_LOGS} y GROUP BY run)
        SELECT r.table_name, r.run_id, coalesce(p.lp, 0) AS ledger_pass, coalesce(p.lf, 0) AS ledger_fail,
               coalesce(g.lc, 0) AS log_completions, coalesce(g.lfl, 0) AS log_failures,
               g.run IS NOT NULL AS has_log,
               g.run IS NOT NULL AND coalesce(p.lp, 0) = coalesce(g.lc, 0)
                 AND coalesce(p.lf, 0) = coalesce(g.lfl, 0) AS consistent
        FROM {_RUNS} r
        LEFT JOIN p ON p.table_name = r.table_name AND p.run_id = r.run_id
        LEFT JOIN g ON g.run = 'logs/migration-' || r.table_name || '-' || r.run_id || '.log'"""

PARTITION_DURATIONS_SQL = _DURATIONS

SLOWEST_PARTITIONS_SQL = f"""
        WITH d AS ({_DURATIONS})
        SELECT regexp_extract(run, 'logs/migration-(.*)-(\\d+)\\.log$', 1) AS table_name,
               row_number() OVER (PARTITION BY regexp_extract(run, 'logs/migration-(.*)-(\\d+)\\.log$', 1)
                                  ORDER BY seconds DESC, run, partition_id, started)::INTEGER AS rank,
               run, partition_id, seconds
        FROM d WHERE outcome <> 'unfinished' AND seconds IS NOT NULL
        QUALIFY rank <= 10"""

PARTITION_SKEW_REPORT_SQL = f"""
        WITH d AS (SELECT table_name, run_id, partition_id,
                          CAST(regexp_extract(run_info, 'rowsWritten=(\\d+)', 1) AS BIGINT) AS rows
                   FROM {_PARTS} p
                   WHERE status = 'PASS' AND regexp_extract(run_info, 'rowsWritten=(\\d+)', 1) <> '')
        SELECT table_name, run_id, count(*) AS partitions, sum(rows)::BIGINT AS rows_written,
               max(rows) AS max_rows, arg_max(partition_id, {{'r': rows, 'p': partition_id}}) AS hottest_partition,
               CASE WHEN sum(rows) > 0 THEN max(rows) / (sum(rows) / count(*)) END AS skew
        FROM d GROUP BY table_name, run_id"""

REPAIR_TARGET_SQL = f"""
    WITH s AS ({_FLAT_SOURCE}), t AS ({_TARGET}),
         j AS (SELECT s.*, t.id IS NULL AS fresh, t.created_by AS by_, t.migration_date AS date_, t.source_system AS system_,
                      s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.order_total IS NOT DISTINCT FROM t.order_total
                      AND s.status IS NOT DISTINCT FROM t.status AND s.created_at IS NOT DISTINCT FROM t.created_at AS same
               FROM s LEFT JOIN t ON s.id = t.id)
    SELECT id, customer_id, order_total, status, created_at,
           CASE WHEN same AND NOT fresh THEN by_ ELSE 'LOADER' END AS created_by,
           CASE WHEN same AND NOT fresh THEN date_ ELSE '2024-12-16' END AS migration_date,
           CASE WHEN same AND NOT fresh THEN system_ ELSE 'DOCSTORE_PROD' END AS source_system,
           CASE WHEN fresh THEN 'inserted' WHEN same THEN 'kept' ELSE 'updated' END AS action
    FROM j
"""

CATCH_UP_LOAD_SQL = f"""
    WITH s AS ({_FLAT_SOURCE}), b AS ({_LATEST}), columns_of AS (
        SELECT s.*, 'load' AS written_by FROM s WHERE id NOT IN (SELECT id FROM b)
        UNION ALL
        SELECT b.* EXCLUDE exportedAt, CASE WHEN id IN (SELECT id FROM s) THEN 'replace' ELSE 'append' END FROM b)
    SELECT id, customer_id, order_total, status, created_at, {_AUDIT}, written_by FROM columns_of
"""

MIGRATION_PROGRESS_SQL = f"""
    WITH roots AS (ROOTS),
         r AS (SELECT table_name, root_run_id, count(*) AS runs, min(start_time) AS first_start, max(end_time) AS last_end
               FROM {_RUNS} JOIN roots USING (table_name, run_id) GROUP BY ALL),
         p AS (SELECT table_name, root_run_id, partition_id, token_min, token_max, bool_or(status = 'PASS') AS done,
                      sum(CASE WHEN status = 'PASS' THEN TRY_CAST(regexp_extract(run_info, 'rowsWritten=([0-9]+)', 1) AS BIGINT) END) AS written
               FROM {_PARTS} JOIN roots USING (table_name, run_id) GROUP BY ALL),
         n AS (SELECT table_name, root_run_id, count(*) AS partitions, count_if(done) AS loaded, sum(written) AS written FROM p GROUP BY ALL)
    SELECT table_name, root_run_id, runs, coalesce(partitions, 0) AS partitions, coalesce(loaded, 0) AS loaded,
           coalesce(partitions - loaded, 0) AS pending, coalesce(written, 0) AS rows_written,
           coalesce(partitions > 0 AND partitions = loaded, false) AS complete, first_start, last_end
    FROM r LEFT JOIN n USING (table_name, root_run_id)
""".replace("ROOTS", RUN_HISTORY_SQL)


REFERENCE_SQL: dict[str, str] = {
    "upsert_delta_replace": UPSERT_DELTA_REPLACE_SQL,
    "insert_delta_if_absent": INSERT_DELTA_IF_ABSENT_SQL,
    "full_row_diff": FULL_ROW_DIFF_SQL,
    "sampled_row_diff": SAMPLED_ROW_DIFF_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "key_sample": KEY_SAMPLE_SQL,
    "merge_preview": MERGE_PREVIEW_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "resolve_key": RESOLVE_KEY_SQL,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS_SQL,
    "encode_binary": ENCODE_BINARY_SQL,
    "source_filter": SOURCE_FILTER_SQL,
    "source_project": SOURCE_PROJECT_SQL,
    "cast_columns": CAST_COLUMNS_SQL,
    "cast_loss_report": CAST_LOSS_REPORT_SQL,
    "log_diagnostics": LOG_DIAGNOSTICS_SQL,
    "daily_error_trend": DAILY_ERROR_TREND_SQL,
    "ledger_log_consistency": LEDGER_LOG_CONSISTENCY_SQL,
    "partition_durations": PARTITION_DURATIONS_SQL,
    "slowest_partitions": SLOWEST_PARTITIONS_SQL,
    "repair_target": REPAIR_TARGET_SQL,
    "catch_up_load": CATCH_UP_LOAD_SQL,
    "migration_progress": MIGRATION_PROGRESS_SQL,
}
