SELECT content_id, final_rank, p AS stand_in_probability, final_refresh_score, final_reason_codes,
  suggested_action, confidence
FROM final_rules
