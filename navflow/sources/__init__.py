"""Table readers, feed publishing and replay, NAV storage and report files."""
