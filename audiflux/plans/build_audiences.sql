WITH held AS (
  SELECT v AS visitorId, list(DISTINCT id) AS ids
  FROM (SELECT id, unnest(visitorIds) AS v FROM segment_lists WHERE id IS NOT NULL) WHERE v IS NOT NULL GROUP BY v
)
SELECT 'winback' AS audience, visitorId FROM held
WHERE list_has_any(ids, ['sg_cart_abandoners_7d', 'sg_returning_30d']) AND NOT list_contains(ids, 'sg_high_value_buyers')
UNION ALL
SELECT 'active_app_users', visitorId FROM held WHERE list_has_all(ids, ['sg_mobile_app_users', 'sg_returning_30d'])
UNION ALL
SELECT 'prospects', visitorId FROM held
WHERE list_contains(ids, 'sg_all_known_visitors')
  AND NOT list_has_any(ids, ['sg_newsletter_optin', 'sg_high_value_buyers'])
