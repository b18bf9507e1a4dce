"""Query plans: cleaning, feature marts, checks, reports and the refresh job."""
