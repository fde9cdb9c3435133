SELECT 'comparables' AS output_name, count(*) AS row_count FROM match_comparables
UNION ALL SELECT 'summary', count(*) FROM similarity_stage
UNION ALL SELECT 'flags', count(*) FROM flagging_stage
UNION ALL SELECT 'stats', count(*) FROM flag_stats
UNION ALL SELECT 'breakdown', count(*) FROM flag_breakdown
UNION ALL SELECT 'brief', least(count(*), 1) FROM flagging_stage WHERE severity = 'CRITICAL'
