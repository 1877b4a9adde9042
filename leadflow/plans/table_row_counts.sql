SELECT 'leads' AS table_name, count(*) AS row_count FROM leads
UNION ALL SELECT 'calls', count(*) FROM calls
UNION ALL SELECT 'demos', count(*) FROM demos
UNION ALL SELECT 'objections', count(*) FROM objections
UNION ALL SELECT 'assignments', count(*) FROM assignments
