-- Thread-grain conversation summary from the processed zone, replacing the
-- transformed table. {processed} and {transformed} name the zone databases.
-- Same plan as the DataFrame version: threads, one window per order for the
-- answered delays and the priority flag, one join to the order's cities.
WITH threads AS (
    SELECT orderId, customerId, agentId,
           min(messageSentTime) AS started,
           max(messageSentTime) AS last_time,
           min(CASE WHEN coalesce(fromId = agentId, false) THEN messageSentTime END) AS first_agent,
           min(CASE WHEN coalesce(fromId = customerId, false) THEN messageSentTime END) AS first_customer,
           count_if(coalesce(fromId = agentId, false)) AS n_agent,
           count_if(coalesce(fromId = customerId, false)) AS n_customer,
           coalesce(bool_or(resolution), false) AS resolved,
           coalesce(bool_or(priority), false) AS any_priority
    FROM {processed}.customer_agent_messages
    GROUP BY orderId, customerId, agentId
),
keyed AS (
    SELECT *, coalesce(orderId, xxhash64(customerId, agentId)) AS wkey FROM threads
),
windowed AS (
    SELECT *,
           CASE WHEN orderId IS NOT NULL THEN
               collect_list(CASE WHEN orderId IS NOT NULL AND first_agent IS NOT NULL
                                 THEN timestampdiff(SECOND, started, first_agent) END)
                   OVER (PARTITION BY wkey)
           END AS delays,
           max(CASE WHEN orderId IS NOT NULL THEN any_priority END) OVER (PARTITION BY wkey) AS order_priority
    FROM keyed
),
exploded AS (
    SELECT w.*, d.delay FROM windowed w LATERAL VIEW OUTER explode(delays) d AS delay
),
cities AS (
    SELECT DISTINCT orderId AS city_order, cityCode FROM {processed}.orders WHERE orderId IS NOT NULL
)
INSERT OVERWRITE TABLE {transformed}.customer_agent_conversations
SELECT e.orderId,
       c.cityCode,
       CAST(e.first_agent AS TIMESTAMP_NTZ),
       CAST(e.first_customer AS TIMESTAMP_NTZ),
       CAST(e.n_agent AS INT),
       CAST(e.n_customer AS INT),
       CASE WHEN e.first_customer < e.first_agent THEN 'customer' ELSE 'agent' END,
       CAST(e.started AS TIMESTAMP_NTZ),
       CAST(e.delay AS INT),
       CAST(e.last_time AS TIMESTAMP_NTZ),
       CASE WHEN c.city_order IS NULL THEN NULL WHEN e.order_priority THEN '1' ELSE '0' END,
       e.resolved
FROM exploded e
LEFT JOIN cities c ON e.wkey = c.city_order AND e.orderId IS NOT NULL
