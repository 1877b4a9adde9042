SELECT snr_sm_id, jnr_sm_id, cycle, lead_id, assigned_date FROM assignments
