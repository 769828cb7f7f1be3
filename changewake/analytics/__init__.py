"""E-commerce user behavior reports. Input events use the `event_facts` schema."""
