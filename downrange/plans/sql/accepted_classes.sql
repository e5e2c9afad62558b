'orbital', 'suborbital', 'non_earth_launch', 'not_a_launch_vehicle'
