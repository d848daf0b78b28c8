"""Job plans: each public function takes (spark, raw_root, ...) and returns a DataFrame."""
