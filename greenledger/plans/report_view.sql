-- The cost and carbon report as a catalog view over two catalog tables.
-- Parameters: :view_name, :billing_table and :carbon_table (qualified names)
-- and :currency (bound as a literal). The statement computes what
-- greenledger.operators.report.cost_carbon_report computes: exact decimal
-- sums rounded half away from zero, carbon rounded per row, all-time labels.
CREATE OR REPLACE VIEW IDENTIFIER(:view_name) AS
WITH lines AS (
    SELECT billing_account_id,
           service.id AS service_id,
           service.description AS service_description,
           project.id AS project_id,
           project.number AS project_number,
           project.name AS project_name,
           location.location AS location,
           location.country AS country,
           location.region AS region,
           location.zone AS zone,
           CASE
               WHEN invoice.month IS NULL THEN CAST(NULL AS DATE)
               WHEN invoice.month RLIKE r'\A[0-9]{4}(0[1-9]|1[0-2])\z'
                   THEN make_date(CAST(substr(invoice.month, 1, 4) AS INT), CAST(substr(invoice.month, 5, 2) AS INT), 1)
               ELSE raise_error(concat('invalid invoice month (expected yyyyMM): ''', invoice.month, ''''))
           END AS usage_month,
           CAST(cost AS DECIMAL(28, 9)) AS cost,
           CAST(CAST(cost AS DECIMAL(28, 9)) + coalesce(
               aggregate(credits.amount, CAST(0 AS DECIMAL(28, 9)),
                         (acc, x) -> CAST(acc + coalesce(CAST(x AS DECIMAL(28, 9)), CAST(0 AS DECIMAL(28, 9)))
                                          AS DECIMAL(28, 9))),
               CAST(0 AS DECIMAL(28, 9))) AS DECIMAL(28, 9)) AS net,
           usage.unit AS usage_unit,
           usage.amount AS usage_amount
    FROM IDENTIFIER(:billing_table)
    WHERE currency = :currency
),
-- Each line counts in its cost group and in its unit, so one scan serves both.
sums AS (
    SELECT billing_account_id, service_id, project_number, location, usage_month,
           service_description, project_id, project_name, country, region, zone, usage_unit,
           grouping(usage_unit) AS is_cost,
           CAST(round(sum(cost), 3) AS DOUBLE) AS monthly_cost,
           CAST(round(sum(net), 3) AS DOUBLE) AS monthly_net_cost,
           CAST(round(sum(CAST(usage_amount AS DECIMAL(38, 9))), 3) AS DOUBLE) AS amount
    FROM lines
    WHERE billing_account_id IS NOT NULL AND service_id IS NOT NULL AND project_number IS NOT NULL
      AND location IS NOT NULL AND usage_month IS NOT NULL
    GROUP BY GROUPING SETS (
        (billing_account_id, service_id, project_number, location, usage_month,
         service_description, project_id, project_name, country, region, zone),
        (billing_account_id, service_id, project_number, location, usage_month, usage_unit))
),
keys AS (
    SELECT billing_account_id, service_id, project_number, location, usage_month,
           collect_list(CASE WHEN is_cost = 1 THEN named_struct(
               'service_description', service_description, 'project_id', project_id, 'project_name', project_name,
               'country', country, 'region', region, 'zone', zone,
               'monthly_cost', monthly_cost, 'monthly_net_cost', monthly_net_cost) END) AS costs,
           sort_array(collect_list(CASE WHEN is_cost = 0 THEN named_struct('unit', usage_unit, 'amount', amount) END))
               AS monthly_usage_volume
    FROM sums
    GROUP BY billing_account_id, service_id, project_number, location, usage_month
),
scopes AS (
    SELECT billing_account_id,
           service.id AS service_id,
           project.number AS project_number,
           location.location AS location,
           usage_month,
           round(carbon_footprint_kgCO2e.scope1, 3) AS carbon_footprint_kgCO2e_scope1,
           round(carbon_footprint_kgCO2e.scope2.location_based, 3) AS carbon_footprint_kgCO2e_scope2,
           round(carbon_footprint_kgCO2e.scope3, 3) AS carbon_footprint_kgCO2e_scope3,
           round(carbon_footprint_total_kgCO2e.location_based, 3) AS carbon_footprint_kgCO2e
    FROM IDENTIFIER(:carbon_table)
),
label_elements AS (
    SELECT DISTINCT project_number, key, value
    FROM (SELECT project.number AS project_number, inline(project.labels)
    FROM IDENTIFIER(:billing_table)
    WHERE project IS NOT NULL)
),
labels AS (
    SELECT project_number, sort_array(collect_list(named_struct('key', key, 'value', value))) AS labels
    FROM label_elements
    GROUP BY project_number
)
SELECT k.billing_account_id,
       named_struct('id', k.service_id, 'description', c.service_description) AS service,
       named_struct('id', c.project_id, 'number', k.project_number, 'name', c.project_name) AS project,
       named_struct('location', k.location, 'country', c.country, 'region', c.region, 'zone', c.zone) AS location,
       k.usage_month,
       c.monthly_cost,
       c.monthly_net_cost,
       s.carbon_footprint_kgCO2e_scope1,
       s.carbon_footprint_kgCO2e_scope2,
       s.carbon_footprint_kgCO2e_scope3,
       s.carbon_footprint_kgCO2e,
       l.labels,
       k.monthly_usage_volume
FROM keys k
JOIN scopes s
  ON k.billing_account_id = s.billing_account_id AND k.service_id = s.service_id
 AND k.project_number = s.project_number AND k.location = s.location AND k.usage_month = s.usage_month
LEFT JOIN labels l
  ON k.project_number = l.project_number
LATERAL VIEW inline(k.costs) c
