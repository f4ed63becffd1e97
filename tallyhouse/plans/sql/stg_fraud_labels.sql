SELECT * FROM current_labels
