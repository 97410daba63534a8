"""An exact metric-space similarity join on word shingles, using Jaccard distance."""
