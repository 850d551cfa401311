"""The jobs: rates, dimensions, marts, reports, commerce, auction, freshness,
entitlements, checks and the daily build."""
