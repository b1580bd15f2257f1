-- The stored leads replayed as a lead-shaped feed: null status becomes Open, null temperature Cold.
SELECT lead_id, phone_normalized, crm_id, email, name, source, campaign_id, state, category, assigned_bd_id,
       assigned_date, coalesce(status, 'Open') AS status, coalesce(temperature, 'Cold') AS temperature,
       last_call_date, last_crm_update, created_at
FROM leads
