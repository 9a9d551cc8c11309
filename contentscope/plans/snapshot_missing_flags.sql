-- Per export line, 1 where a numeric field holds a finite number.
SELECT CAST(source_row AS BIGINT) AS source_row, content_id,
  CAST(coalesce(isfinite(try_cast(trim(search_volume) AS DOUBLE)), false) AS INTEGER) AS has_search_volume,
  CAST(coalesce(isfinite(try_cast(trim(competition) AS DOUBLE)), false) AS INTEGER) AS has_competition,
  CAST(coalesce(isfinite(try_cast(trim(cpc) AS DOUBLE)), false) AS INTEGER) AS has_cpc,
  CAST(coalesce(isfinite(try_cast(trim(word_count) AS DOUBLE)), false) AS INTEGER) AS has_word_count,
  CAST(coalesce(isfinite(try_cast(trim(char_count) AS DOUBLE)), false) AS INTEGER) AS has_char_count,
  CAST(coalesce(isfinite(try_cast(trim(days_since_last_update) AS DOUBLE)), false) AS INTEGER) AS has_days_since_last_update,
  CAST(coalesce(isfinite(try_cast(trim(avg_position) AS DOUBLE)), false) AS INTEGER) AS has_avg_position,
  CAST(coalesce(isfinite(try_cast(trim(trend_pct) AS DOUBLE)), false) AS INTEGER) AS has_trend_pct
FROM content_snapshot
