SELECT direction, severity, count(*) AS count FROM flagging_stage WHERE flag = 'FLAGGED' GROUP BY ALL
