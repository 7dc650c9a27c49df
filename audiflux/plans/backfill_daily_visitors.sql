-- Per (visitor value, UTC day): distinct non-null segment ids, sorted.
SELECT v AS visitorId, day,
       coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s IS NOT NULL)), []::VARCHAR[]) AS segmentIds
FROM (SELECT e.id AS s, unnest(e.visitorIds) AS v, CAST(timezone('UTC', e."timestamp") AS DATE) AS day
      FROM segment_events e WHERE e."timestamp" IS NOT NULL)
GROUP BY v, day
