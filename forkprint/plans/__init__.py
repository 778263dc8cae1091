"""End-to-end pipelines that orchestrate enrichment, warehouse loads, analysis and model training."""
