"""Multi-step workflows that write their results: migrations, imports and repairs."""
