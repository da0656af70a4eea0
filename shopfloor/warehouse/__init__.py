"""The star schema: staging, snapshots, dimensions, facts and their tests."""
