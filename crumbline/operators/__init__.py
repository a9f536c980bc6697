"""DataFrame -> DataFrame building blocks: cleaning, enrichment, KPIs, checks and analytics."""
