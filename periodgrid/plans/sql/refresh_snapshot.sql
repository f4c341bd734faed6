SELECT * FROM {publishable_snapshot}
