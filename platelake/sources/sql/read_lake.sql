SELECT table_name, row_id, frame_id, createDateTime FROM stored_rows
