SELECT conversion_id, session_id, session_action_counter, last_action_by_session_count,
       session_action_counter = last_action_by_session_count AS is_last_action_by_session,
       conversions_by_session
FROM session_counters
