-- needs: behavior_shared
SELECT log_offset, arrived_at, line, reason FROM behavior_parsed WHERE reason IS NOT NULL
