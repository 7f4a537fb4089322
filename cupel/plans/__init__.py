"""End-to-end pipelines that build the models in dependency order."""
