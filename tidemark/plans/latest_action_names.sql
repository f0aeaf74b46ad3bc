-- needs: dimension_shared
SELECT action, action_name, version FROM current_names
