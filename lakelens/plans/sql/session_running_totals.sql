-- Per capture of a counted section: captures of the same session and section with seq at most its seq.
WITH caps AS (
    SELECT DISTINCT session_id, seq, section FROM captures
    WHERE section IN ('data_sources', 'data_targets', 'consumption_patterns', 'business_rules',
                      'conversation_context', 'cross_validations')
)
SELECT session_id, seq, section,
       count(*) OVER (PARTITION BY session_id, section ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM caps
