"""Jobs and reports: each public function takes ``(spark, folder)``, reads the
raw tables of ``folder`` and returns the result DataFrame (jobs also write
their tables)."""
