-- Violations of keys, required columns, references and lengths, per table, rule and column.
WITH v AS (
  SELECT 'team_leaders' AS table_name, 'duplicate_key' AS rule, 'tl_id' AS column_name, count(*) - count(DISTINCT tl_id) AS violations FROM team_leaders
  UNION ALL SELECT 'bds', 'duplicate_key', 'bd_id', count(*) - count(DISTINCT bd_id) FROM bds
  UNION ALL SELECT 'campaigns', 'duplicate_key', 'campaign_id', count(*) - count(DISTINCT campaign_id) FROM campaigns
  UNION ALL SELECT 'leads', 'duplicate_key', 'lead_id', count(*) - count(DISTINCT lead_id) FROM leads
  UNION ALL SELECT 'calls', 'duplicate_key', 'call_id', count(*) - count(DISTINCT call_id) FROM calls
  UNION ALL SELECT 'sale_orders', 'duplicate_key', 'order_id', count(*) - count(DISTINCT order_id) FROM sale_orders
  UNION ALL SELECT 'followups', 'duplicate_key', 'followup_id', count(*) - count(DISTINCT followup_id) FROM followups
  UNION ALL SELECT 'collections', 'duplicate_key', 'collection_id', count(*) - count(DISTINCT collection_id) FROM collections
  UNION ALL SELECT 'team_leaders', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM team_leaders
  UNION ALL SELECT 'bds', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM bds
  UNION ALL SELECT 'campaigns', 'not_null', 'source', count(*) FILTER (WHERE source IS NULL) FROM campaigns
  UNION ALL SELECT 'calls', 'not_null', 'call_timestamp', count(*) FILTER (WHERE call_timestamp IS NULL) FROM calls
  UNION ALL SELECT 'sale_orders', 'not_null', 'gross_amount', count(*) FILTER (WHERE gross_amount IS NULL) FROM sale_orders
  UNION ALL SELECT 'sale_orders', 'not_null', 'net_amount', count(*) FILTER (WHERE net_amount IS NULL) FROM sale_orders
  UNION ALL SELECT 'sale_orders', 'not_null', 'sale_date', count(*) FILTER (WHERE sale_date IS NULL) FROM sale_orders
  UNION ALL SELECT 'followups', 'not_null', 'scheduled_date', count(*) FILTER (WHERE scheduled_date IS NULL) FROM followups
  UNION ALL SELECT 'collections', 'not_null', 'amount_due', count(*) FILTER (WHERE amount_due IS NULL) FROM collections
  UNION ALL SELECT 'collections', 'not_null', 'due_date', count(*) FILTER (WHERE due_date IS NULL) FROM collections
  UNION ALL SELECT 'leads', 'orphan', 'assigned_bd_id', count(*) FROM leads WHERE assigned_bd_id IS NOT NULL AND assigned_bd_id NOT IN (SELECT bd_id FROM bds WHERE bd_id IS NOT NULL)
  UNION ALL SELECT 'calls', 'orphan', 'bd_id', count(*) FROM calls WHERE bd_id IS NOT NULL AND bd_id NOT IN (SELECT bd_id FROM bds WHERE bd_id IS NOT NULL)
  UNION ALL SELECT 'sale_orders', 'orphan', 'bd_id', count(*) FROM sale_orders WHERE bd_id IS NOT NULL AND bd_id NOT IN (SELECT bd_id FROM bds WHERE bd_id IS NOT NULL)
  UNION ALL SELECT 'followups', 'orphan', 'bd_id', count(*) FROM followups WHERE bd_id IS NOT NULL AND bd_id NOT IN (SELECT bd_id FROM bds WHERE bd_id IS NOT NULL)
  UNION ALL SELECT 'calls', 'orphan', 'lead_id', count(*) FROM calls WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
  UNION ALL SELECT 'sale_orders', 'orphan', 'lead_id', count(*) FROM sale_orders WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
  UNION ALL SELECT 'followups', 'orphan', 'lead_id', count(*) FROM followups WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)
  UNION ALL SELECT 'leads', 'orphan', 'campaign_id', count(*) FROM leads WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
  UNION ALL SELECT 'collections', 'orphan', 'order_id', count(*) FROM collections WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sale_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'team_leaders', 'too_long', c, n FROM (SELECT 'tl_id' AS c, count(*) FILTER (WHERE length(tl_id) > 50) AS n FROM team_leaders UNION ALL SELECT 'name', count(*) FILTER (WHERE length(name) > 100) FROM team_leaders)
  UNION ALL SELECT 'bds', 'too_long', c, n FROM (SELECT 'bd_id' AS c, count(*) FILTER (WHERE length(bd_id) > 50) AS n FROM bds UNION ALL SELECT 'name', count(*) FILTER (WHERE length(name) > 100) FROM bds
      UNION ALL SELECT 'team_leader_id', count(*) FILTER (WHERE length(team_leader_id) > 50) FROM bds UNION ALL SELECT 'team_id', count(*) FILTER (WHERE length(team_id) > 50) FROM bds
      UNION ALL SELECT 'status', count(*) FILTER (WHERE length(status) > 20) FROM bds)
  UNION ALL SELECT 'campaigns', 'too_long', c, n FROM (SELECT 'campaign_id' AS c, count(*) FILTER (WHERE length(campaign_id) > 50) AS n FROM campaigns
      UNION ALL SELECT 'name', count(*) FILTER (WHERE length(name) > 100) FROM campaigns UNION ALL SELECT 'source', count(*) FILTER (WHERE length(source) > 50) FROM campaigns)
  UNION ALL SELECT 'leads', 'too_long', c, n FROM (SELECT 'lead_id' AS c, count(*) FILTER (WHERE length(lead_id) > 50) AS n FROM leads
      UNION ALL SELECT 'phone_normalized', count(*) FILTER (WHERE length(phone_normalized) > 15) FROM leads
      UNION ALL SELECT 'crm_id', count(*) FILTER (WHERE length(crm_id) > 50) FROM leads UNION ALL SELECT 'email', count(*) FILTER (WHERE length(email) > 100) FROM leads
      UNION ALL SELECT 'name', count(*) FILTER (WHERE length(name) > 100) FROM leads UNION ALL SELECT 'source', count(*) FILTER (WHERE length(source) > 50) FROM leads
      UNION ALL SELECT 'campaign_id', count(*) FILTER (WHERE length(campaign_id) > 50) FROM leads UNION ALL SELECT 'state', count(*) FILTER (WHERE length(state) > 50) FROM leads
      UNION ALL SELECT 'category', count(*) FILTER (WHERE length(category) > 50) FROM leads UNION ALL SELECT 'assigned_bd_id', count(*) FILTER (WHERE length(assigned_bd_id) > 50) FROM leads
      UNION ALL SELECT 'status', count(*) FILTER (WHERE length(status) > 20) FROM leads UNION ALL SELECT 'temperature', count(*) FILTER (WHERE length(temperature) > 10) FROM leads)
  UNION ALL SELECT 'calls', 'too_long', c, n FROM (SELECT 'call_id' AS c, count(*) FILTER (WHERE length(call_id) > 50) AS n FROM calls
      UNION ALL SELECT 'lead_id', count(*) FILTER (WHERE length(lead_id) > 50) FROM calls UNION ALL SELECT 'bd_id', count(*) FILTER (WHERE length(bd_id) > 50) FROM calls
      UNION ALL SELECT 'outcome', count(*) FILTER (WHERE length(outcome) > 50) FROM calls)
  UNION ALL SELECT 'sale_orders', 'too_long', c, n FROM (SELECT 'order_id' AS c, count(*) FILTER (WHERE length(order_id) > 50) AS n FROM sale_orders
      UNION ALL SELECT 'lead_id', count(*) FILTER (WHERE length(lead_id) > 50) FROM sale_orders UNION ALL SELECT 'bd_id', count(*) FILTER (WHERE length(bd_id) > 50) FROM sale_orders
      UNION ALL SELECT 'course_id', count(*) FILTER (WHERE length(course_id) > 50) FROM sale_orders UNION ALL SELECT 'payment_type', count(*) FILTER (WHERE length(payment_type) > 20) FROM sale_orders
      UNION ALL SELECT 'status', count(*) FILTER (WHERE length(status) > 20) FROM sale_orders)
  UNION ALL SELECT 'followups', 'too_long', c, n FROM (SELECT 'followup_id' AS c, count(*) FILTER (WHERE length(followup_id) > 50) AS n FROM followups
      UNION ALL SELECT 'lead_id', count(*) FILTER (WHERE length(lead_id) > 50) FROM followups UNION ALL SELECT 'bd_id', count(*) FILTER (WHERE length(bd_id) > 50) FROM followups
      UNION ALL SELECT 'status', count(*) FILTER (WHERE length(status) > 20) FROM followups)
  UNION ALL SELECT 'collections', 'too_long', c, n FROM (SELECT 'collection_id' AS c, count(*) FILTER (WHERE length(collection_id) > 50) AS n FROM collections
      UNION ALL SELECT 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM collections UNION ALL SELECT 'status', count(*) FILTER (WHERE length(status) > 20) FROM collections))
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
