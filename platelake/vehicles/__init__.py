"""Vehicle analyses built on detections: visits, trips, tracks, plate variants and identities."""
