"""Multi-step jobs and the ready-to-run queries over a folder of tables."""
