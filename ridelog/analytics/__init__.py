"""Read-only reports on classes, the fleet, riders and incoming requests."""
