-- Profile-favorite bridge rows.
SELECT * FROM favorites_bridge
