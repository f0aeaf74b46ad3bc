-- The current row of each exact action code: its highest version.
current_names AS (
  SELECT action, action_name, version FROM (
    SELECT *, row_number() OVER (PARTITION BY action ORDER BY version DESC) AS rn FROM action_names)
  WHERE rn = 1
)