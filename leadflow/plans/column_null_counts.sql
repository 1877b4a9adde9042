SELECT 'leads' AS table_name, 'lead_id' AS column_name, count(*) - count(lead_id) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'age' AS column_name, count(*) - count(age) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'gender' AS column_name, count(*) - count(gender) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'current_city' AS column_name, count(*) - count(current_city) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'current_education' AS column_name, count(*) - count(current_education) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'parent_occupation' AS column_name, count(*) - count(parent_occupation) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'lead_gen_source' AS column_name, count(*) - count(lead_gen_source) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'registered_at' AS column_name, count(*) - count(registered_at) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'leads' AS table_name, 'updated_at' AS column_name, count(*) - count(updated_at) AS null_count, count(*) AS row_count FROM leads
UNION ALL SELECT 'calls' AS table_name, 'call_id' AS column_name, count(*) - count(call_id) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'lead_id' AS column_name, count(*) - count(lead_id) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'jnr_sm_id' AS column_name, count(*) - count(jnr_sm_id) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'lead_stage' AS column_name, count(*) - count(lead_stage) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'call_status' AS column_name, count(*) - count(call_status) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'call_reason' AS column_name, count(*) - count(call_reason) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'call_done_date' AS column_name, count(*) - count(call_done_date) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'calls' AS table_name, 'logged_at' AS column_name, count(*) - count(logged_at) AS null_count, count(*) AS row_count FROM calls
UNION ALL SELECT 'demos' AS table_name, 'lead_id' AS column_name, count(*) - count(lead_id) AS null_count, count(*) AS row_count FROM demos
UNION ALL SELECT 'demos' AS table_name, 'demo_watched_date' AS column_name, count(*) - count(demo_watched_date) AS null_count, count(*) AS row_count FROM demos
UNION ALL SELECT 'demos' AS table_name, 'language' AS column_name, count(*) - count(language) AS null_count, count(*) AS row_count FROM demos
UNION ALL SELECT 'demos' AS table_name, 'watched_percentage' AS column_name, count(*) - count(watched_percentage) AS null_count, count(*) AS row_count FROM demos
UNION ALL SELECT 'objections' AS table_name, 'lead_id' AS column_name, count(*) - count(lead_id) AS null_count, count(*) AS row_count FROM objections
UNION ALL SELECT 'objections' AS table_name, 'reasons_for_not_interested_in_demo' AS column_name, count(*) - count(reasons_for_not_interested_in_demo) AS null_count, count(*) AS row_count FROM objections
UNION ALL SELECT 'objections' AS table_name, 'reasons_for_not_interested_to_consider' AS column_name, count(*) - count(reasons_for_not_interested_to_consider) AS null_count, count(*) AS row_count FROM objections
UNION ALL SELECT 'objections' AS table_name, 'reasons_for_not_interested_to_convert' AS column_name, count(*) - count(reasons_for_not_interested_to_convert) AS null_count, count(*) AS row_count FROM objections
UNION ALL SELECT 'assignments' AS table_name, 'snr_sm_id' AS column_name, count(*) - count(snr_sm_id) AS null_count, count(*) AS row_count FROM assignments
UNION ALL SELECT 'assignments' AS table_name, 'jnr_sm_id' AS column_name, count(*) - count(jnr_sm_id) AS null_count, count(*) AS row_count FROM assignments
UNION ALL SELECT 'assignments' AS table_name, 'cycle' AS column_name, count(*) - count(cycle) AS null_count, count(*) AS row_count FROM assignments
UNION ALL SELECT 'assignments' AS table_name, 'lead_id' AS column_name, count(*) - count(lead_id) AS null_count, count(*) AS row_count FROM assignments
UNION ALL SELECT 'assignments' AS table_name, 'assigned_date' AS column_name, count(*) - count(assigned_date) AS null_count, count(*) AS row_count FROM assignments
