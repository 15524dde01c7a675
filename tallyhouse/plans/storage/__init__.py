"""Read-only reports on an object store inventory. No objects are moved or deleted."""
