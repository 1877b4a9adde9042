SELECT DISTINCT call_reason FROM calls
