-- Each cross-section validation judged on the captures of its session with a smaller seq.
WITH caps AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, section, fields FROM captures),
checks AS (
    SELECT session_id, seq, fields['validation_type'] AS validation_type,
           count(*) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_validations
    FROM caps WHERE section = 'cross_validations'
),
judged AS (
    SELECT c.*,
        EXISTS (SELECT 1 FROM caps x WHERE x.session_id = c.session_id AND x.seq < c.seq AND x.section = 'data_sources') AS has_src,
        EXISTS (SELECT 1 FROM caps x WHERE x.session_id = c.session_id AND x.seq < c.seq AND x.section = 'data_targets') AS has_tgt,
        EXISTS (SELECT 1 FROM caps x WHERE x.session_id = c.session_id AND x.seq < c.seq AND x.section = 'consumption_patterns') AS has_cons,
        (SELECT coalesce(x.fields['performance_requirements'] IS NOT NULL AND x.fields['performance_requirements'] <> '', false)
           FROM caps x WHERE x.session_id = c.session_id AND x.seq < c.seq AND x.section = 'nfrs'
           ORDER BY x.seq DESC LIMIT 1) AS perf
    FROM checks c
)
SELECT session_id, seq, validation_type, total_validations,
       CASE WHEN validation_type = 'volume_consistency' AND has_src AND has_tgt
                THEN 'Consider volume processing capacity alignment between sources and targets'
            WHEN validation_type = 'latency_alignment' AND has_cons AND coalesce(perf, false)
                THEN 'Ensure performance NFRs align with consumer latency expectations'
       END AS recommendation
FROM judged
