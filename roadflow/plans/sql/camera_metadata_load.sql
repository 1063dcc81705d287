SELECT * FROM sheet_cameras
