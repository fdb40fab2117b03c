-- Requested borrower ids, one row per element of each request's earliest
-- received body; bodies that are not JSON arrays of integers are flagged.
WITH earliest AS (
  SELECT request_id, arg_min({'endpoint': endpoint, 'body': body}, received_at) AS r
  FROM request_log GROUP BY request_id
), firsts AS (
  SELECT request_id, r.endpoint AS endpoint, r.body AS body FROM earliest
), as_json AS (
  SELECT request_id, endpoint,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM firsts
), arrays AS (
  SELECT request_id, endpoint,
         CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[]) END AS elems
  FROM as_json
), checked AS (
  SELECT request_id, endpoint, elems,
         elems IS NOT NULL AND coalesce(list_bool_and(list_transform(elems,
             lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(CAST(x AS VARCHAR) AS BIGINT) IS NOT NULL)), true) AS valid
  FROM arrays
), ids AS (
  SELECT request_id, endpoint, valid,
         CASE WHEN valid THEN list_transform(elems, lambda x: CAST(CAST(x AS VARCHAR) AS BIGINT))
         END AS ids
  FROM checked
)
SELECT request_id, endpoint, valid, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS BIGINT) AS id
FROM ids WHERE ids IS NULL OR len(ids) = 0
UNION ALL
SELECT request_id, endpoint, valid, CAST(p.i - 1 AS INTEGER) AS pos, ids[p.i] AS id
FROM ids, LATERAL (SELECT unnest(range(1, len(ids) + 1)) AS i) p
WHERE ids IS NOT NULL AND len(ids) > 0
