SELECT COLUMNS(*)::VARCHAR FROM staged_launches
