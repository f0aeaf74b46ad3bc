-- needs: amounts_shared
SELECT 'keyed' AS feed, line_id, line, reason FROM keyed_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'timed' AS feed, line_id, line, reason FROM timed_checked WHERE reason IS NOT NULL
