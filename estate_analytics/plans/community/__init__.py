"""Community event analytics: turnout, organizers, scheduling conflicts and the attendance graph."""
