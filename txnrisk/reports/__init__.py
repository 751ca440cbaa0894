"""Volume, alert and score reports, computed exactly or approximated cheaply with sketches."""
